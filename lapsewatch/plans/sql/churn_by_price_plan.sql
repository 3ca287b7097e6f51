SELECT plan_id, plan_type, discount_pct,
       count(customer_id) AS customer_count,
       count(*) FILTER (churned = 1) AS churned_count,
       avg(churned) AS churn_rate
FROM price_plans FULL JOIN $running_customers ON plan_id = held_plan
GROUP BY ALL
