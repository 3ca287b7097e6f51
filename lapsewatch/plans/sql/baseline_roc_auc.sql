-- The Mann-Whitney statistic, from ranks in which ties share their mean.
WITH scores AS (
    UNPIVOT (SELECT churned, recency::DOUBLE AS recency, unpaid_share,
                    complaint_count::DOUBLE AS complaint_count
             FROM $simple_scores)
    ON recency, unpaid_share, complaint_count INTO NAME score_name VALUE score
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
              + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
    FROM scores
)
SELECT score_name,
       count(*) FILTER (churned = 1) AS churners,
       count(*) FILTER (churned = 0) AS stayers,
       (sum(mean_rank * churned) - churners * (churners + 1) / 2) / nullif(churners * stayers, 0)
           AS roc_auc
FROM (SELECT unnest(['recency', 'unpaid_share', 'complaint_count']) AS score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
