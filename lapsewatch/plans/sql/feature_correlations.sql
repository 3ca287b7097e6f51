WITH train AS MATERIALIZED (
    SELECT * FROM $snapshot_values WHERE split_name = 'train'
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r
    FROM train a JOIN train b ON a.customer_id = b.customer_id AND a.feature < b.feature
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT *
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b
      FROM $numeric_columns a JOIN $numeric_columns b ON a.feature < b.feature)
LEFT JOIN measured USING (feature_a, feature_b)
