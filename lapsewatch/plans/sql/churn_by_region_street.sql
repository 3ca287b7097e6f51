WITH located AS (
    SELECT customer_id, churned, region, coalesce(street_id, 0) AS street_id
    FROM $churn_labels LEFT JOIN customers USING (customer_id)
    WHERE as_of = DATE '2018-08-02'
)
SELECT grain,
       CASE WHEN grain != 'total' THEN region END AS region,
       CASE WHEN grain = 'street' THEN street_id END AS street_id,
       count(customer_id) AS customer_count,
       count(*) FILTER (churned = 1) AS churned_count,
       avg(churned) AS churn_rate
FROM (SELECT *, unnest(['street', 'region', 'total']) AS grain FROM located)
GROUP BY 1, 2, 3
