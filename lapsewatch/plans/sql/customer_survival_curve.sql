WITH lives AS (
    SELECT customer_id, max(end_date) <= DATE '2019-02-02' AS lapsed,
           (least(max(end_date), DATE '2019-02-02') - min(start_date))::INTEGER AS lifetime_days
    FROM $valid_terms
    WHERE start_date <= DATE '2019-02-02'
    GROUP BY customer_id
), counts AS (
    SELECT DISTINCT region, lifetime_days,
           count(*) OVER (PARTITION BY region ORDER BY lifetime_days DESC) AS at_risk,
           count(*) FILTER (lapsed) OVER (PARTITION BY region, lifetime_days) AS lapsed_count,
           count(*) FILTER (NOT lapsed) OVER (PARTITION BY region, lifetime_days) AS censored_count
    FROM lives LEFT JOIN customers USING (customer_id)
)
SELECT *,
       product(1 - lapsed_count / at_risk) OVER (PARTITION BY region ORDER BY lifetime_days)
           AS survival
FROM counts
