-- Every cell of the ten history tables as text, with its column's place and its row's first value.
WITH records AS (
    SELECT 'results' AS table_name, resultid AS row_id, to_json(t) AS record FROM results t
    UNION ALL SELECT 'qualifying', qualifyid, to_json(t) FROM qualifying t
    UNION ALL SELECT 'sprint_results', sprintid, to_json(t) FROM sprint_results t
    UNION ALL SELECT 'lap_times', raceid, to_json(t) FROM lap_times t
    UNION ALL SELECT 'pit_stops', raceid, to_json(t) FROM pit_stops t
    UNION ALL SELECT 'races', raceid, to_json(t) FROM races t
    UNION ALL SELECT 'drivers', driverid, to_json(t) FROM drivers t
    UNION ALL SELECT 'constructors', constructorid, to_json(t) FROM constructors t
    UNION ALL SELECT 'circuits', circuitid, to_json(t) FROM circuits t
    UNION ALL SELECT 'statuses', statusid, to_json(t) FROM statuses t
),
cells AS (
    SELECT table_name, row_id, unnest(json_keys(record)) AS column_name,
           generate_subscripts(json_keys(record), 1) AS ordinal, unnest(record -> '$.*') AS cell
    FROM records
)
SELECT table_name, row_id, column_name, ordinal,
       CASE WHEN cell::VARCHAR <> 'NaN' THEN cell ->> '$' END AS value
FROM cells
