SELECT customer_id, region, max(end_date) AS last_end,
       coalesce(sum(total_price / (duration_days + 1)), 0) AS daily_revenue
FROM (SELECT DISTINCT * FROM $clean_subscriptions) LEFT JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL AND start_date <= DATE '2019-02-02' AND end_date > DATE '2019-02-02'
GROUP BY customer_id, region
