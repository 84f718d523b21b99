WITH sessions AS (
    SELECT DISTINCT qualifyid, raceid, driverid, constructorid, position,
           q1 AS q1_text, q2 AS q2_text, q3 AS q3_text, t1.ms AS q1_ms, t2.ms AS q2_ms, t3.ms AS q3_ms
    FROM qualifying
    LEFT JOIN lap_time_values t1 ON t1.text = q1
    LEFT JOIN lap_time_values t2 ON t2.text = q2
    LEFT JOIN lap_time_values t3 ON t3.text = q3
)
SELECT row_number() OVER (ORDER BY qualifyid) AS qualify_key, qualifyid AS qualify_id,
       race_key, driver_key, constructor_key, position, q1_ms, q2_ms, q3_ms,
       nullif(regexp_replace(COLUMNS('q._text'), '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), '')
FROM sessions
JOIN dim_race ON race_id = raceid
JOIN dim_driver ON driver_id = driverid
JOIN dim_constructor ON constructor_id = constructorid
