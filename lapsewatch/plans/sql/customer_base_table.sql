WITH subscribers AS (
    SELECT *,
           CASE WHEN last_end > DATE '2019-02-02' THEN 0 ELSE 1 END AS inactive_now,
           CASE WHEN last_end > DATE '2018-08-02' THEN 0 ELSE 1 END AS inactive_6m,
           CASE WHEN last_end > DATE '2018-02-02' THEN 0 ELSE 1 END AS inactive_12m
    FROM $subscription_profile
)
SELECT customer_id, region, coalesce(street_id, 0) AS street_id,
       coalesce(complaint_count, 0) AS complaint_count,
       last_complaint, first_complaint,
       coalesce(complaints_per_day, 0) AS complaints_per_day,
       coalesce(COLUMNS('^(product|complaint_type|solution_type)_([0-9]|unknown)'), 0),
       coalesce(COLUMNS('^meals_(regular|exceptional)_'), 0),
       first_start, last_end,
       coalesce(COLUMNS('^(tenure|subscri|paid|unpaid|meal_|price|credit|duration)|discount'), 0),
       coalesce(COLUMNS('^(meals_per_day|custom_event|other_product)_'), 0),
       coalesce(COLUMNS('^inactive_'), 0)
FROM customers
FULL JOIN $complaint_profile USING (customer_id)
FULL JOIN subscribers USING (customer_id)
