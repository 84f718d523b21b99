WITH known AS (
    SELECT 'raceid' AS column_name, raceid AS id FROM races
    UNION SELECT 'driverid', driverid FROM drivers
    UNION SELECT 'constructorid', constructorid FROM constructors
    UNION SELECT 'statusid', statusid FROM statuses
    UNION SELECT 'circuitid', circuitid FROM circuits
),
links AS (
    SELECT table_name, column_name, value::BIGINT AS id
    FROM history_cells
    WHERE column_name IN ('raceid', 'driverid', 'constructorid', 'statusid', 'circuitid')
      AND (ordinal > 1 OR table_name IN ('lap_times', 'pit_stops'))
)
SELECT table_name, l.column_name, count(*) AS row_count,
       count(*) FILTER (l.id IS NULL) AS null_refs,
       count(l.id) FILTER (k.id IS NULL) AS orphan_rows,
       count(DISTINCT l.id) FILTER (k.id IS NULL) AS orphan_ids
FROM links l LEFT JOIN known k ON k.column_name = l.column_name AND k.id = l.id
GROUP BY ALL
