WITH split AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){10}') AS well_formed,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
               AS fields
    FROM complaint_file_lines
    WHERE line_text != '' AND NOT starts_with(line_text, 'complaint_id,')
), texts AS (
    SELECT line_id, well_formed, fields[1] AS id, fields[2] AS owner, fields[3] AS moment,
           fields[4] AS product, fields[6] AS kind, fields[10] AS feedback
    FROM split
), records AS (
    SELECT line_id,
           $big(id) AS complaint_id,
           $big(owner) AS customer_id,
           try_strptime(moment, '%Y-%m-%d %H:%M:%S') AS complaint_date,
           CASE WHEN product = 'NA' THEN 0 ELSE $whole(product) END AS product_id,
           $whole(kind) AS complaint_type_id,
           CASE WHEN feedback = 'NA' THEN 'no response' ELSE feedback END AS feedback_desc
    FROM texts
    WHERE well_formed
      AND complaint_id IS NOT NULL
      AND (owner IS NULL OR customer_id IS NOT NULL)
      AND (moment IS NULL OR complaint_date::VARCHAR = moment)
      AND (kind IS NULL OR complaint_type_id IS NOT NULL)
)
SELECT line_id,
       CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN complaint_id IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
       records.* EXCLUDE (line_id)
FROM texts LEFT JOIN records USING (line_id)
