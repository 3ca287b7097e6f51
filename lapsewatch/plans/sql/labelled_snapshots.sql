WITH subscribers AS (
    SELECT *,
           CASE WHEN last_end > as_of - INTERVAL 12 MONTH THEN 0 ELSE 1 END AS inactive_12m,
           CASE WHEN last_end > as_of - INTERVAL 6 MONTH THEN 0 ELSE 1 END AS inactive_6m,
           CASE WHEN last_end > as_of THEN 0 ELSE 1 END AS inactive_now
    FROM $dated_subscription_profiles JOIN $churn_labels USING (as_of, customer_id)
)
SELECT split_name, customer_id, region, coalesce(street_id, 0) AS street_id,
       coalesce(COLUMNS('^meals_(regular|exceptional)_'), 0),
       first_start, last_end,
       coalesce(COLUMNS('^(tenure|subscri|paid|unpaid|meal_|price|credit|duration)|discount'), 0),
       coalesce(COLUMNS('^(meals_per_day|custom_event|other_product)_'), 0),
       coalesce(COLUMNS('^inactive_'), 0),
       coalesce(churned, 0) AS churned,
       coalesce(complaint_count, 0) AS complaint_count,
       last_complaint, first_complaint,
       coalesce(complaints_per_day, 0) AS complaints_per_day,
       coalesce(COLUMNS('^(product|complaint_type|solution_type)_([0-9]|unknown)'), 0)
FROM subscribers
FULL JOIN $dated_complaint_profiles USING (as_of, customer_id)
JOIN $snapshot_days USING (as_of)
LEFT JOIN customers USING (customer_id)
