SELECT c.customer_id IS NOT NULL AS in_customers,
       s.customer_id IS NOT NULL AS in_subscriptions,
       k.customer_id IS NOT NULL AS in_complaints,
       count(*) AS customer_count,
       coalesce(sum(s.facts), 0)::BIGINT AS subscription_rows,
       coalesce(sum(k.facts), 0)::BIGINT AS complaint_rows
FROM customers c
FULL JOIN (SELECT customer_id, count(*) AS facts FROM subscriptions GROUP BY 1) s
    USING (customer_id)
FULL JOIN (SELECT customer_id, count(*) AS facts FROM complaints GROUP BY 1) k
    USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
