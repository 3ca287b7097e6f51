SELECT complaint_id, c.customer_id, count(t.subscription_id) AS covering_count,
       arg_max(t.subscription_id, (start_date, t.subscription_id)) AS subscription_id,
       arg_max(end_date - day, (start_date, t.subscription_id))::INTEGER AS days_left
FROM (SELECT DISTINCT complaint_id, customer_id, complaint_date::DATE AS day FROM complaints) c
LEFT JOIN $valid_terms t ON c.customer_id = t.customer_id AND day BETWEEN start_date AND end_date
GROUP BY complaint_id, c.customer_id
