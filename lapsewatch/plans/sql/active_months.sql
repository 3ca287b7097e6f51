SELECT DISTINCT customer_id,
       unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE
           AS month_start
FROM $valid_terms
