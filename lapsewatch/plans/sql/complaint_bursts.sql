WITH marked AS (
    SELECT *, CASE WHEN complaint_date <= lag(complaint_date) OVER in_order + INTERVAL 72 HOUR
                   THEN 0 ELSE 1 END AS opens
    FROM $timed_complaints
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY complaint_date)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY complaint_date) AS episode
    FROM marked
)
SELECT customer_id, min(complaint_date) AS burst_start, max(complaint_date) AS burst_end,
       count(*) AS complaint_count
FROM numbered
GROUP BY customer_id, episode
HAVING count(*) >= 3
