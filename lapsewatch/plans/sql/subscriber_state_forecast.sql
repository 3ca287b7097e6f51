WITH RECURSIVE days AS (
    SELECT (DATE '2018-02-02' + to_months(n::INTEGER))::DATE AS day FROM range(13) AS months(n)
), states AS (
    SELECT customer_id, day,
           CASE WHEN max(end_date) > day THEN 'active'
                WHEN max(end_date) > day - INTERVAL 6 MONTH THEN 'lapsed'
                ELSE 'dormant' END AS state_name
    FROM subscriptions JOIN days ON start_date <= day
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, day
), moves AS (
    SELECT state_name, lead(state_name) OVER (PARTITION BY customer_id ORDER BY day) AS moved_to
    FROM states
), names AS (
    SELECT unnest(['active', 'lapsed', 'dormant']) AS state_name
), shares AS (
    SELECT state_name, target,
           coalesce(avg((moved_to = target)::INTEGER), (state_name = target)::INTEGER) AS share
    FROM (SELECT state_name, unnest(['active', 'lapsed', 'dormant']) AS target FROM names)
    LEFT JOIN moves USING (state_name)
    GROUP BY state_name, target
), forecast AS (
    SELECT 0 AS months_ahead, state_name,
           (count(*) FILTER (day = DATE '2019-02-02'))::DOUBLE AS expected_customers
    FROM names LEFT JOIN states USING (state_name)
    GROUP BY state_name
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * share)
    FROM forecast JOIN shares USING (state_name)
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT * FROM forecast
