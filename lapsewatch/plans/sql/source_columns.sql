SELECT table_name, column_name, ordinal_position::INTEGER AS column_no, data_type
FROM information_schema.columns
WHERE table_name IN ('customers', 'subscriptions', 'complaints', 'deliveries', 'price_plans')
