WITH ranked AS (
    SELECT churned, avg(churned) OVER () AS overall_rate, sum(churned) OVER () AS all_churners,
           10 * (row_number() OVER (ORDER BY recency DESC, customer_id) - 1) // count(*) OVER () + 1
               AS tenth
    FROM $simple_scores
    WHERE recency IS NOT NULL
)
SELECT tenth::INTEGER AS decile, count(*) AS customer_count, sum(churned)::BIGINT AS churned_count,
       avg(churned) / nullif(overall_rate, 0) AS lift,
       sum(sum(churned)) OVER (ORDER BY tenth) / nullif(all_churners, 0) AS captured_share
FROM ranked
GROUP BY tenth, overall_rate, all_churners
