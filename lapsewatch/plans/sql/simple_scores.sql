SELECT customer_id, churned, last_end,
       (as_of - last_end)::INTEGER AS recency,
       unpaid_count / subscription_count AS unpaid_share,
       coalesce(complaint_count, 0) AS complaint_count
FROM $churn_labels
JOIN $dated_subscription_profiles USING (as_of, customer_id)
LEFT JOIN $dated_complaint_profiles USING (as_of, customer_id)
WHERE as_of = DATE '2018-08-02'
