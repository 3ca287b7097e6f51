SELECT 'customers' AS table_name, *
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM customers)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL
SELECT 'subscriptions' AS table_name, *
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM subscriptions)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL
SELECT 'complaints' AS table_name, *
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM complaints)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL
SELECT 'deliveries' AS table_name, *
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM deliveries)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL
SELECT 'price_plans' AS table_name, *
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM price_plans)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
