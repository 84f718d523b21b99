-- Every raw result, copies included, with its values in the warehouse's types.
WITH renamed AS (SELECT *, fastestlap AS fastest_lap FROM clean_nulls)
SELECT resultid AS result_id, raceid AS race_id, driverid AS driver_id, constructorid AS constructor_id,
       statusid AS status_id, grid, positionorder AS position_order, laps,
       try_cast(points::VARCHAR AS DECIMAL(6, 2)) AS points,
       try_cast(regexp_extract(COLUMNS(['position', 'milliseconds', 'fastest_lap', 'rank']), '^ *[+-]?\d+ *$')
                AS INTEGER),
       time AS time_text, fastestlaptime AS fastest_lap_time_text, ms AS fastest_lap_ms,
       try_cast(regexp_extract(fastestlapspeed, '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(8, 3)) AS fastest_lap_speed
FROM renamed LEFT JOIN lap_time_values ON text = fastestlaptime
