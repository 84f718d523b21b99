WITH cells AS (
    SELECT table_name, column_name, ordinal,
           nullif(regexp_replace(value, '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), '') AS value
    FROM history_cells
    WHERE table_name NOT IN ('sprint_results', 'lap_times', 'pit_stops')
),
counts AS (
    SELECT table_name, column_name,
           CASE WHEN ordinal = 1 THEN count(value) - count(DISTINCT value) END AS "unique",
           count(*) FILTER (value IS NULL AND (
               ordinal = 1
               OR column_name IN ('forename', 'surname', 'status', 'year', 'round')
               OR column_name IN ('raceid', 'driverid', 'constructorid')
               OR column_name = 'name' AND table_name <> 'races'
           )) AS not_null,
           count(*) FILTER (value IS NOT NULL AND CASE
               WHEN column_name IN ('dob', 'date')
                   THEN try_cast(regexp_extract(value, '^ *\d{4}-\d\d-\d\d *$') AS DATE) IS NULL OR trim(value) < '0001'
               WHEN column_name IN ('alt', 'position', 'milliseconds', 'fastestlap', 'rank')
                   THEN try_cast(regexp_extract(value, '^ *[+-]?\d+ *$') AS INTEGER) IS NULL
               WHEN column_name = 'points' THEN try_cast(value AS DECIMAL(6, 2)) IS NULL
               WHEN column_name = 'fastestlapspeed'
                   THEN try_cast(regexp_extract(value, '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(8, 3)) IS NULL
           END) AS "type",
           count(*) FILTER (length(value) > CASE
               WHEN column_name = 'code' THEN 10
               WHEN column_name IN ('fastestlaptime', 'q1', 'q2', 'q3') THEN 20
               WHEN column_name = 'time' AND table_name = 'results' THEN 50
               WHEN column_name IN ('driverref', 'constructorref', 'circuitref', 'forename', 'surname',
                                    'nationality', 'country', 'status') THEN 100
               WHEN column_name IN ('name', 'location') THEN 150
           END) AS "length"
    FROM cells
    GROUP BY table_name, column_name, ordinal
)
SELECT * FROM (UNPIVOT counts ON "unique", not_null, "type", "length" INTO NAME rule VALUE violations)
WHERE violations > 0
UNION ALL
SELECT table_name, column_name, 'foreign_key', orphan_rows
FROM orphan_check
WHERE table_name IN ('results', 'qualifying', 'races') AND orphan_rows > 0
