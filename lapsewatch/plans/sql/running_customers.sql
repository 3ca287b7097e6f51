SELECT customer_id, churned,
       first(plan_id ORDER BY start_date DESC, subscription_id DESC) AS held_plan
FROM $churn_labels JOIN subscriptions USING (customer_id)
WHERE as_of = DATE '2018-08-02' AND start_date <= as_of AND end_date > as_of
GROUP BY ALL
