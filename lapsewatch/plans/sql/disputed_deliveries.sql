SELECT DISTINCT delivery_id, subscription_id, customer_id, delivery_date
FROM deliveries JOIN subscriptions s USING (subscription_id)
WHERE EXISTS (FROM complaints c
              WHERE c.customer_id = s.customer_id
                AND complaint_date BETWEEN delivery_date AND delivery_date + INTERVAL 48 HOUR)
