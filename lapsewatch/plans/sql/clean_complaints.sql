SELECT complaint_id, customer_id, complaint_date,
       CASE WHEN product_id = 'NA' THEN 0 ELSE $whole(product_id) END AS product_id,
       product_name, complaint_type_id,
       CASE WHEN solution_type_id = 'NA' THEN 0
            ELSE $whole(solution_type_id) END AS solution_type_id,
       CASE WHEN solution_desc = 'NA' THEN 'no solution' ELSE solution_desc END AS solution_desc,
       CASE WHEN feedback_type_id = 'NA' THEN 0
            ELSE $whole(feedback_type_id) END AS feedback_type_id,
       CASE WHEN feedback_desc = 'NA' THEN 'no response' ELSE feedback_desc END AS feedback_desc
FROM complaints
