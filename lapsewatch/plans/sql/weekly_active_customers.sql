-- Whom each weekly run scores, with the features that it reports.
WITH weeks AS (
    SELECT DATE '2019-02-02' + 7 * week::INTEGER AS as_of FROM range(1, 9) AS numbers(week)
), terms AS (
    SELECT *
    FROM $subscription_entries JOIN weeks ON coalesce(updated_at::DATE <= as_of, true)
    QUALIFY row_number() OVER (PARTITION BY as_of, subscription_id
                               ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), subscribers AS (
    SELECT as_of, customer_id, count(*) AS subscription_count,
           count(*) FILTER (payment_status = 'Paid') AS paid_count,
           coalesce(sum($amount(total_credit)), 0)::DECIMAL(28,2) AS credit_total,
           max(end_date) AS last_end
    FROM terms
    WHERE change_kind IS DISTINCT FROM 'delete' AND customer_id IS NOT NULL AND start_date <= as_of
    GROUP BY as_of, customer_id
), complainers AS (
    SELECT as_of, customer_id, count(*) AS made
    FROM (SELECT customer_id, complaint_date FROM complaints
          UNION ALL
          SELECT customer_id, complaint_date FROM $parsed_complaint_lines WHERE status = 'ok')
    JOIN weeks ON complaint_date::DATE <= as_of
    GROUP BY as_of, customer_id
)
SELECT subscribers.*, coalesce(made, 0) AS complaint_count
FROM subscribers LEFT JOIN complainers USING (as_of, customer_id)
WHERE last_end > as_of
