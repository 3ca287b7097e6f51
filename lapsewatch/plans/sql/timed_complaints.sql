SELECT DISTINCT complaint_id, customer_id, complaint_date
FROM complaints
WHERE customer_id IS NOT NULL AND complaint_date IS NOT NULL
