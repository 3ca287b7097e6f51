WITH latest AS (
    SELECT DISTINCT ON (customer_id) *
    FROM $clean_complaints
    WHERE complaint_date < TIMESTAMP '2018-08-03'
    ORDER BY complaint_date DESC, complaint_id DESC
)
SELECT complaint_id IS NOT NULL AS complained, complaint_type_id, solution_type_id,
       count(customer_id) AS customer_count,
       count(*) FILTER (churned = 1) AS churned_count,
       avg(churned) AS churn_rate
FROM $running_customers LEFT JOIN latest USING (customer_id)
GROUP BY ALL
