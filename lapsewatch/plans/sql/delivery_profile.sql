WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, delivery_class) AS class_size
    FROM (SELECT DISTINCT * FROM $clean_deliveries)
    JOIN (SELECT DISTINCT subscription_id, customer_id FROM subscriptions) USING (subscription_id)
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS delivery_count,
       count(DISTINCT subscription_id) AS subscription_count,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
       count(*) FILTER (delivery_class = 'NA') AS unclassed_count,
       first(delivery_class ORDER BY class_size DESC, delivery_class) AS main_class
FROM owned
GROUP BY customer_id
