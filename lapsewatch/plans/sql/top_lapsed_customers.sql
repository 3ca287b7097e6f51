WITH lapsed AS (
    SELECT customer_id, coalesce(price_total, 0) AS price_total, last_end
    FROM $subscription_profile
    WHERE last_end IS NULL OR last_end <= DATE '2019-02-02'
)
SELECT customer_id, region,
       (row_number() OVER (PARTITION BY region ORDER BY price_total DESC, customer_id))::INTEGER
           AS region_rank,
       price_total, last_end
FROM lapsed LEFT JOIN customers USING (customer_id)
QUALIFY region_rank <= 10
