SELECT column_name, category, count(*) AS customer_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER
           AS category_index
FROM $member_categories
WHERE split_name = 'train'
GROUP BY column_name, category
