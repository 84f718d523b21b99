WITH facts AS (
    SELECT 'fact_race_results' AS table_name, resultid AS fact_id, raceid, driverid, constructorid FROM results
    UNION SELECT 'fact_qualifying', qualifyid, raceid, driverid, constructorid FROM qualifying
)
SELECT table_name, fact_id, f.raceid AS race_id, f.driverid AS driver_id, f.constructorid AS constructor_id,
       concat_ws(',', CASE WHEN r.raceid IS NULL THEN 'race' END, CASE WHEN d.driverid IS NULL THEN 'driver' END,
                 CASE WHEN c.constructorid IS NULL THEN 'constructor' END) AS unmatched
FROM facts f
LEFT JOIN races r ON r.raceid = f.raceid
LEFT JOIN drivers d ON d.driverid = f.driverid
LEFT JOIN constructors c ON c.constructorid = f.constructorid
WHERE unmatched <> ''
