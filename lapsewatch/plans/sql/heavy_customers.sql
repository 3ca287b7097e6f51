SELECT table_name, customer_id,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS row_count,
       count(*) AS row_estimate
FROM (SELECT 'subscriptions' AS table_name, customer_id FROM subscriptions
      UNION ALL
      SELECT 'complaints', customer_id FROM complaints)
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id
QUALIFY row_estimate * 100 > row_count
