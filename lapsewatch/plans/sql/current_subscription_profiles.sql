SELECT customer_id, count(*) AS subscription_count,
       count(*) FILTER (payment_status = 'Paid') AS paid_count,
       sum(total_price)::DECIMAL(28,2) AS price_total,
       min(start_date) AS first_start, max(end_date) AS last_end,
       CASE WHEN last_end > DATE '2019-02-02' THEN 0 ELSE 1 END AS inactive_now
FROM $current_subscriptions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
