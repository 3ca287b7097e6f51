-- The usual snapshots of each day, over tables that are replaced by what was known on that day.
WITH versions AS (
    SELECT *
    FROM (FROM subscriptions UNION ALL BY NAME FROM subscription_revisions)
    JOIN $snapshot_days ON replaced_at IS NULL OR replaced_at >= as_of + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY as_of, subscription_id
                               ORDER BY replaced_at NULLS LAST, revision_id) = 1
), known_versions AS (
    SELECT * EXCLUDE (as_of) FROM versions WHERE coalesce(loaded_on <= as_of, true)
), known_complaints AS (
    SELECT * EXCLUDE (as_of)
    FROM complaints JOIN $snapshot_days ON coalesce(loaded_on <= as_of, true)
), last_ends AS (
    SELECT customer_id, max(end_date) AS final_end FROM subscriptions GROUP BY customer_id
), features AS (
    (WITH subscriptions AS (FROM known_versions WHERE split_name = 'train'),
          complaints AS (FROM known_complaints WHERE split_name = 'train')
     FROM $labelled_snapshots WHERE split_name = 'train')
    UNION ALL
    (WITH subscriptions AS (FROM known_versions WHERE split_name = 'validation'),
          complaints AS (FROM known_complaints WHERE split_name = 'validation')
     FROM $labelled_snapshots WHERE split_name = 'validation')
)
SELECT as_of, features.* EXCLUDE (split_name) REPLACE (
           CASE WHEN subscription_count = 0 OR final_end > as_of + INTERVAL 6 MONTH THEN 0 ELSE 1 END
           AS churned)
FROM features JOIN $snapshot_days USING (split_name) LEFT JOIN last_ends USING (customer_id)
