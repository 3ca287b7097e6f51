WITH timeline AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at NULLS FIRST)
        AS valid_to
    FROM (SELECT DISTINCT ON (subscription_id, updated_at) *
          FROM $subscription_entries
          ORDER BY update_id DESC)
)
SELECT subscription_id,
       (row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at NULLS FIRST))::INTEGER
           AS version_no,
       updated_at AS valid_from, valid_to, customer_id, end_date, payment_status,
       $amount(total_credit) AS total_credit
FROM timeline
WHERE change_kind IS DISTINCT FROM 'delete'
