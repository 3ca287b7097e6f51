WITH counts AS (
    SELECT DISTINCT recency AS threshold,
           count(*) FILTER (churned = 1) OVER (ORDER BY recency DESC) AS true_positives,
           count(*) FILTER (churned = 0) OVER (ORDER BY recency DESC) AS false_positives
    FROM $simple_scores
    WHERE recency IS NOT NULL
)
SELECT *,
       true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS hit_rate
FROM counts
