WITH active AS (
    SELECT month_start,
           lag(month_start) OVER (PARTITION BY customer_id ORDER BY month_start) AS before
    FROM $active_months
), calendar AS (
    SELECT unnest(generate_series(min(month_start), DATE '2019-01-01', INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM active
), counts AS (
    SELECT month_start, count(active.month_start) AS active_count, count(before) AS seen_count,
           count(*) FILTER (before = month_start - INTERVAL 1 MONTH) AS stayed_count
    FROM calendar LEFT JOIN active USING (month_start)
    GROUP BY month_start
)
SELECT month_start, active_count,
       active_count - seen_count AS new_count,
       seen_count - stayed_count AS returned_count,
       lag(active_count, 1, 0) OVER (ORDER BY month_start) - stayed_count AS lost_count
FROM counts
