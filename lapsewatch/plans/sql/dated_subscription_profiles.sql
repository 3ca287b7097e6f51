-- The profile as of each snapshot day, and over all history where as_of is null.
SELECT as_of, customer_id,
       sum(meals_regular)::BIGINT AS meals_regular_total,
       avg(meals_regular) AS meals_regular_mean,
       sum(meals_exceptional)::BIGINT AS meals_exceptional_total,
       avg(meals_exceptional) AS meals_exceptional_mean,
       min(start_date) AS first_start,
       max(end_date) AS last_end,
       (max(end_date) - min(start_date))::INTEGER AS tenure_days,
       count(*) AS subscription_count,
       count(*) FILTER (payment_status = 'Paid') AS paid_count,
       count(*) FILTER (payment_status = 'Not Paid') AS unpaid_count,
       paid_count / subscription_count AS paid_share,
       avg(meal_price) AS meal_price_mean,
       sum(product_discount)::DECIMAL(28,2) AS product_discount_total,
       sum(plan_discount)::DECIMAL(28,2) AS plan_discount_total,
       sum(total_discount)::DECIMAL(28,2) AS discount_total,
       sum(total_price)::DECIMAL(28,2) AS price_total,
       sum(total_credit)::DECIMAL(28,2) AS credit_total,
       sum(duration_days)::BIGINT AS subscribed_days,
       avg(duration_days) AS duration_mean,
       avg(meals_per_day) AS meals_per_day_mean,
       count(*) FILTER (product_name = 'Custom Events') AS custom_event_count,
       count(product_name) - custom_event_count AS other_product_count
FROM $clean_subscriptions
JOIN (SELECT as_of FROM $snapshot_days UNION ALL SELECT NULL)
    ON as_of IS NULL OR start_date <= as_of
WHERE customer_id IS NOT NULL
GROUP BY as_of, customer_id
