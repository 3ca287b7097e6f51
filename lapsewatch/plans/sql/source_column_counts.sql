SELECT table_name, column_name,
       count(value) AS row_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value = 'NA') AS na_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       coalesce(sum(length(value)) FILTER (data_type = 'VARCHAR'), 0)::BIGINT AS char_count
FROM $source_columns LEFT JOIN $source_cells USING (table_name, column_name)
GROUP BY ALL
