SELECT complaint_date::DATE AS complaint_day, region, count(*) AS complaint_count,
       count(*) FILTER (solution_type_id = 'NA') AS unsolved_count,
       count(*) FILTER (loaded_on - complaint_date::DATE > 2) AS late_count
FROM complaints LEFT JOIN customers USING (customer_id)
WHERE complaint_date IS NOT NULL
GROUP BY ALL
