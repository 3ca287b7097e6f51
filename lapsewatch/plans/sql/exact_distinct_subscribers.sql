SELECT period_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT customer_id, strftime(start_date, '%Y-%m') AS month,
             unnest([month, month[:4], 'all']) AS period_name
      FROM subscriptions
      WHERE customer_id IS NOT NULL AND start_date IS NOT NULL)
GROUP BY period_name
