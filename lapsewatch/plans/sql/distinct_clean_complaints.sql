SELECT DISTINCT complaint_id, customer_id, complaint_date, product_id, complaint_type_id,
                solution_type_id, solution_desc
FROM $clean_complaints
