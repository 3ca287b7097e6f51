WITH covered AS (
    SELECT DISTINCT customer_id,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM $valid_terms
), islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS island
    FROM covered
), spells AS (
    SELECT customer_id, min(day) AS spell_start, max(day) AS spell_end,
           count(*)::INTEGER AS covered_days
    FROM islands
    GROUP BY customer_id, island
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS spell_no,
       spell_start, spell_end, covered_days,
       (SELECT count(*) FROM $valid_terms t
        WHERE t.customer_id = spells.customer_id
          AND start_date BETWEEN spell_start AND spell_end) AS subscription_count,
       (spell_start - lag(spell_end) OVER in_order - 1)::INTEGER AS gap_days
FROM spells
WINDOW in_order AS (PARTITION BY customer_id ORDER BY spell_start)
