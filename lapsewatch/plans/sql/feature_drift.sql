WITH shares AS (
    SELECT *,
           count(*) FILTER (split_name = 'train') OVER so_far
               / nullif(count(*) FILTER (split_name = 'train') OVER whole, 0) AS train_share,
           count(*) FILTER (split_name = 'validation') OVER so_far
               / nullif(count(*) FILTER (split_name = 'validation') OVER whole, 0) AS later_share
    FROM $snapshot_values
    WINDOW whole AS (PARTITION BY feature),
           so_far AS (PARTITION BY feature ORDER BY round(value, 6))
)
SELECT feature,
       avg(value) FILTER (split_name = 'train') AS train_mean,
       avg(value) FILTER (split_name = 'validation') AS validation_mean,
       max(abs(train_share - later_share)) AS max_gap
FROM $numeric_columns LEFT JOIN shares USING (feature)
GROUP BY feature
