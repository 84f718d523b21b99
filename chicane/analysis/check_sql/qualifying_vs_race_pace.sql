WITH one_lap AS (
    SELECT raceid AS race_id, driverid AS driver_id, min(ms) AS qualifying_ms
    FROM (SELECT raceid, driverid, unnest([q1, q2, q3]) AS text FROM qualifying) JOIN lap_time_values USING (text)
    WHERE ms > 0
    GROUP BY ALL
),
in_race AS (
    SELECT race_id, driver_id, count(*) AS timed_laps, median(ms) AS median_lap_ms
    FROM distinct_laps
    WHERE ms IS NOT NULL
    GROUP BY ALL
)
SELECT *, median_lap_ms / qualifying_ms AS pace_ratio,
       rank() OVER (PARTITION BY race_id ORDER BY qualifying_ms) AS qualifying_rank,
       rank() OVER (PARTITION BY race_id ORDER BY median_lap_ms) AS race_pace_rank
FROM one_lap JOIN in_race USING (race_id, driver_id)
