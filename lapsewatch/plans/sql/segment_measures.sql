SELECT customer_id, greatest(DATE '2019-02-02' - last_end, 0)::INTEGER AS idle_days,
       subscription_count, complaint_count, greatest(price_total, 0) AS price_total
FROM $customer_base_table
WHERE last_end IS NOT NULL
