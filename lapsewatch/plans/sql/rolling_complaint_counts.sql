SELECT c.complaint_id, c.customer_id, c.complaint_date,
       count(*) FILTER (e.complaint_date > c.complaint_date - INTERVAL 720 HOUR) AS count_30d,
       min(epoch(c.complaint_date - e.complaint_date))
           FILTER (e.complaint_date < c.complaint_date) / 86400 AS days_since_previous
FROM $timed_complaints c
JOIN $timed_complaints e ON e.customer_id = c.customer_id AND e.complaint_date <= c.complaint_date
GROUP BY ALL
