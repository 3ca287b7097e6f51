WITH facts AS (
    SELECT split_name, customer_id, end_date > as_of AS running,
           coalesce(loaded_on > as_of, false) AS late
    FROM (SELECT customer_id, start_date AS fact_day, end_date, loaded_on FROM subscriptions
          UNION ALL
          SELECT customer_id, complaint_date::DATE, NULL, loaded_on FROM complaints)
    JOIN $snapshot_days ON fact_day <= as_of
    WHERE customer_id IS NOT NULL
)
SELECT split_name,
       count(*) AS fact_count,
       count(*) FILTER (late) AS late_fact_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (late) AS affected_count,
       customer_count - count(DISTINCT customer_id) FILTER (NOT late) AS unseen_count,
       count(DISTINCT customer_id) FILTER (running)
           - count(DISTINCT customer_id) FILTER (running AND NOT late) AS seemed_inactive_count
FROM facts
GROUP BY split_name
