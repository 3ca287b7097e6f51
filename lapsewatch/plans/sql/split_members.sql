SELECT DISTINCT split_name, as_of, customer_id, region, coalesce(street_id, 0) AS street_id
FROM (SELECT customer_id, start_date AS fact_day FROM subscriptions
      UNION ALL
      SELECT customer_id, complaint_date::DATE FROM complaints)
JOIN $snapshot_days ON fact_day <= as_of
LEFT JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
