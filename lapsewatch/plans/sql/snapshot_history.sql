WITH days AS (
    SELECT (DATE '2017-09-02' + to_months(n::INTEGER))::DATE AS as_of FROM range(12) AS months(n)
), subscribers AS (
    SELECT as_of, customer_id, count(*) AS subscription_count,
           count(*) FILTER (payment_status = 'Paid') AS paid_count,
           coalesce(sum(total_price), 0)::DECIMAL(28,2) AS price_total,
           max(end_date) AS last_end
    FROM $clean_subscriptions JOIN days ON start_date <= as_of
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN last_end > as_of THEN 0 ELSE 1 END AS inactive_now,
       (SELECT count(*) FROM complaints c
        WHERE c.customer_id = p.customer_id AND complaint_date::DATE <= as_of) AS complaint_count,
       (NOT EXISTS (FROM subscriptions s
                    WHERE s.customer_id = p.customer_id
                      AND end_date > as_of + INTERVAL 6 MONTH))::INTEGER AS churned
FROM subscribers p
