SELECT subscription_id, customer_id, start_date, end_date, payment_status,
       $amount(total_price) AS total_price, $amount(total_credit) AS total_credit, updated_at
FROM (SELECT DISTINCT ON (subscription_id) *
      FROM $subscription_entries
      ORDER BY updated_at DESC NULLS LAST, update_id DESC)
WHERE change_kind IS DISTINCT FROM 'delete'
