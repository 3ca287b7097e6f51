WITH judged AS (
    SELECT months_back, churned,
           CASE WHEN last_end > DATE '2018-08-02' - to_months(months_back) THEN 0
                ELSE 1 END AS predicted
    FROM (SELECT unnest([0, 6, 12]) AS months_back) LEFT JOIN $simple_scores ON true
)
SELECT months_back,
       count(*) FILTER (churned = 1 AND predicted = 1) AS true_positives,
       count(*) FILTER (churned = 1 AND predicted = 0) AS false_negatives,
       count(*) FILTER (churned = 0 AND predicted = 1) AS false_positives,
       count(*) FILTER (churned = 0 AND predicted = 0) AS true_negatives,
       (avg(predicted) FILTER (churned = 1) + avg(1 - predicted) FILTER (churned = 0)) / 2
           AS hard_label_auc,
       avg((predicted = churned)::INTEGER) AS accuracy
FROM judged
GROUP BY months_back
