SELECT DISTINCT subscription_id, customer_id, start_date, end_date
FROM subscriptions
WHERE customer_id IS NOT NULL AND end_date >= start_date
