WITH active AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM $active_months
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort_month, DATE '2019-01-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM active
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       cohort_size, count(customer_id) AS active_count, active_count / cohort_size AS retention
FROM calendar LEFT JOIN active USING (cohort_month, month_start)
GROUP BY cohort_month, month_start, cohort_size
