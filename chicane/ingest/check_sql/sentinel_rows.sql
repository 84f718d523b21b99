WITH marked AS (
    SELECT table_name, row_id, column_name, ordinal, count(*) AS copies
    FROM history_cells
    WHERE contains(value, '\N') AND table_name NOT IN ('sprint_results', 'lap_times', 'pit_stops')
    GROUP BY ALL
),
repeated AS (
    SELECT table_name, row_id, string_agg(column_name, ',' ORDER BY ordinal) AS marked_columns,
           unnest(range(max(copies)))
    FROM marked
    GROUP BY table_name, row_id
)
SELECT table_name, row_id, marked_columns, count(*) OVER (PARTITION BY table_name) AS table_matches FROM repeated
