SELECT product_name, year(fact_day)::INTEGER AS report_year,
       count(subscription_id) AS subscription_count,
       count(*) FILTER (renewed = 1) AS renewed_count,
       sum(total_price)::DECIMAL(28,2) AS price_total,
       count(complaint_id) AS complaint_count,
       count(*) FILTER (solution_type_id = 0) AS unsolved_count
FROM (SELECT *, start_date AS fact_day FROM $clean_subscriptions
      UNION ALL BY NAME
      SELECT *, complaint_date::DATE AS fact_day FROM $clean_complaints)
WHERE fact_day IS NOT NULL
GROUP BY ALL
