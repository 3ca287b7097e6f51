-- The profile as of each snapshot day, and over all history where as_of is null.
SELECT as_of, customer_id,
       count(*) AS complaint_count,
       max(complaint_date) AS last_complaint,
       min(complaint_date) AS first_complaint,
       CASE WHEN count(*) = 1 THEN 0
            ELSE count(*) / nullif(date_sub('second', first_complaint, last_complaint) / 86400, 0)
       END AS complaints_per_day,
       count(*) FILTER (product_id = 1) AS product_1,
       count(*) FILTER (product_id = 2) AS product_2,
       count(*) FILTER (product_id = 3) AS product_3,
       count(*) FILTER (product_id = 4) AS product_4,
       count(*) FILTER (product_id = 5) AS product_5,
       count(*) FILTER (product_id = 6) AS product_6,
       count(*) FILTER (product_id = 7) AS product_7,
       count(*) FILTER (product_id = 8) AS product_8,
       count(*) FILTER (product_id = 0) AS product_unknown,
       count(*) FILTER (complaint_type_id = 1) AS complaint_type_1,
       count(*) FILTER (complaint_type_id = 2) AS complaint_type_2,
       count(*) FILTER (complaint_type_id = 3) AS complaint_type_3,
       count(*) FILTER (complaint_type_id = 4) AS complaint_type_4,
       count(*) FILTER (complaint_type_id = 5) AS complaint_type_5,
       count(*) FILTER (complaint_type_id = 6) AS complaint_type_6,
       count(*) FILTER (complaint_type_id = 7) AS complaint_type_7,
       count(*) FILTER (complaint_type_id = 8) AS complaint_type_8,
       count(*) FILTER (complaint_type_id = 9) AS complaint_type_9,
       count(*) FILTER (complaint_type_id = 0) AS complaint_type_unknown,
       count(*) FILTER (solution_type_id = 1) AS solution_type_1,
       count(*) FILTER (solution_type_id = 2) AS solution_type_2,
       count(*) FILTER (solution_type_id = 3) AS solution_type_3,
       count(*) FILTER (solution_type_id = 4) AS solution_type_4,
       count(*) FILTER (solution_type_id = 0) AS solution_type_unknown
FROM $clean_complaints
JOIN (SELECT as_of FROM $snapshot_days UNION ALL SELECT NULL)
    ON as_of IS NULL OR complaint_date::DATE <= as_of
WHERE customer_id IS NOT NULL
GROUP BY as_of, customer_id
