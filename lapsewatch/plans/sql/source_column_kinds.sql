WITH fits AS (
    SELECT table_name, column_name, value,
           NOT regexp_matches(value, '\s') AND $big(value) IS NOT NULL AS is_integer,
           regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AS is_number,
           coalesce(TRY_CAST(value AS DATE)::VARCHAR = value, false) AS is_date,
           coalesce(TRY_CAST(value AS TIMESTAMP)::VARCHAR = value, false) AS is_timestamp,
           unnest([true, false]) AS with_token
    FROM (SELECT DISTINCT * FROM $source_cells WHERE value != '')
), kinds AS (
    SELECT table_name, column_name, with_token,
           CASE WHEN bool_and(is_integer) THEN 'integer'
                WHEN bool_and(is_number) THEN 'number'
                WHEN bool_and(is_date) THEN 'date'
                WHEN bool_and(is_timestamp) THEN 'timestamp' END AS fitting
    FROM fits
    WHERE with_token OR value != 'NA'
    GROUP BY ALL
)
SELECT table_name, column_name, column_no,
       coalesce(max(fitting) FILTER (with_token), 'string') AS kind,
       coalesce(max(fitting) FILTER (NOT with_token), 'string') AS kind_without_na
FROM $source_columns LEFT JOIN kinds USING (table_name, column_name)
GROUP BY ALL
