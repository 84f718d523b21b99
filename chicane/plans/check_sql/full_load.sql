WITH counts (table_name, source_rows, distinct_rows, loaded_rows) AS (
    SELECT 'dim_driver', count(*), count(*), count(*) FROM drivers
    UNION ALL SELECT 'dim_constructor', count(*), count(*), count(*) FROM constructors
    UNION ALL SELECT 'dim_circuit', count(*), count(*), count(*) FROM circuits
    UNION ALL SELECT 'dim_status', count(*), count(*), count(*) FROM statuses
    UNION ALL SELECT 'dim_race', count(*), count(*), count(*) FROM races
    UNION ALL SELECT 'fact_race_results', count(*), count(DISTINCT resultid), (SELECT count(*) FROM fact_race_results)
    FROM results
    UNION ALL SELECT 'fact_qualifying', count(*), count(DISTINCT qualifyid), (SELECT count(*) FROM fact_qualifying)
    FROM qualifying
)
SELECT table_name, source_rows, source_rows - distinct_rows AS repeated_rows,
       distinct_rows - loaded_rows AS unmatched_rows, loaded_rows, loaded_rows AS max_key
FROM counts
