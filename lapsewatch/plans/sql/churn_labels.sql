SELECT as_of, customer_id,
       CASE WHEN bool_or(end_date > horizon) THEN 0 ELSE 1 END AS churned,
       CASE WHEN bool_or(end_date > horizon AND start_date <= horizon) THEN 0
            ELSE 1 END AS churned_bounded
FROM subscriptions
JOIN (SELECT as_of, as_of + INTERVAL 6 MONTH AS horizon FROM $snapshot_days)
    ON customer_id IS NOT NULL
GROUP BY as_of, customer_id
HAVING min(start_date) <= as_of
