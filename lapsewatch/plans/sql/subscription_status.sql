SELECT customer_id, subscription_count, unpaid_count, first_start, last_end,
       CASE WHEN last_end > DATE '2019-02-02' THEN 0 ELSE 1 END AS inactive_now,
       CASE WHEN last_end > DATE '2018-08-02' THEN 0 ELSE 1 END AS inactive_6m,
       CASE WHEN last_end > DATE '2018-02-02' THEN 0 ELSE 1 END AS inactive_12m
FROM $subscription_profile
