SELECT delivery_id, subscription_id, delivery_date,
       coalesce(delivery_class, 'NA') AS delivery_class
FROM deliveries
