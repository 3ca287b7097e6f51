WITH days AS (
    SELECT subscription_id, product_name, total_price, meals_regular, duration_days + 1 AS all_days,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT * FROM $clean_subscriptions WHERE end_date >= start_date)
), shares AS (
    SELECT subscription_id, product_name, total_price, meals_regular,
           date_trunc('month', day)::DATE AS month_start, count(*) / max(all_days) AS share
    FROM days
    GROUP BY ALL
)
SELECT month_start, product_name, count(*) AS subscription_count,
       coalesce(sum(share * total_price), 0) AS revenue,
       coalesce(sum(share * meals_regular), 0) AS meals
FROM shares
GROUP BY ALL
