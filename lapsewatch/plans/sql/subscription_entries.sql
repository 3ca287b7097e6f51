SELECT DISTINCT * FROM subscriptions UNION ALL BY NAME SELECT DISTINCT * FROM subscription_updates
