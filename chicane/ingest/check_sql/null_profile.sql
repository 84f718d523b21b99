SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS nulls_before,
       count(*) FILTER (regexp_full_match(coalesce(value, ''), '[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*')) AS nulls_after
FROM history_cells
GROUP BY ALL
