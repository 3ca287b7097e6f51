WITH members AS (
    SELECT as_of, customer_id, count(*) OVER (PARTITION BY customer_id) AS splits
    FROM $split_members
)
SELECT split_name, as_of,
       count(customer_id) AS row_count,
       count(churned) AS subscriber_count,
       row_count - subscriber_count AS complaint_only_count,
       count(*) FILTER (churned = 1) AS churned_count,
       count(*) FILTER (splits = 2) AS shared_count
FROM $snapshot_days
LEFT JOIN members USING (as_of)
LEFT JOIN $churn_labels USING (as_of, customer_id)
GROUP BY split_name, as_of
