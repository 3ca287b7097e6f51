WITH terms AS (
    SELECT * FROM $valid_terms WHERE start_date <= DATE '2019-02-02'
), lapses AS (
    SELECT DISTINCT customer_id, end_date AS last_day, unnest([30, 90, 180, 365]) AS within_days
    FROM terms ended
    WHERE NOT EXISTS (FROM terms
                      WHERE customer_id = ended.customer_id
                        AND ended.end_date + 1 BETWEEN start_date AND end_date)
)
SELECT date_trunc('quarter', last_day)::DATE AS quarter_start, within_days,
       count(*) AS lapse_count,
       count(*) FILTER (EXISTS (FROM terms
                                WHERE customer_id = lapses.customer_id
                                  AND start_date BETWEEN last_day + 1 AND last_day + within_days))
           AS returned_count,
       returned_count / lapse_count AS win_back_rate
FROM lapses
WHERE last_day + within_days <= DATE '2019-02-02'
GROUP BY 1, 2
