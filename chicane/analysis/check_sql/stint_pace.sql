WITH laps AS (
    SELECT race_id, driver_id, l.lap,
           (1 + count(DISTINCT p.lap) FILTER (p.lap < l.lap))::INTEGER AS stint,
           CASE WHEN l.lap <> 1 AND count(*) FILTER (p.lap = l.lap) = 0 THEN ms END AS clean_ms
    FROM distinct_laps l LEFT JOIN pit_stops p ON raceid = race_id AND driverid = driver_id
    GROUP BY race_id, driver_id, l.lap, ms
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(clean_ms) AS clean_laps, avg(clean_ms) AS mean_lap_ms,
       CASE WHEN count(clean_ms) > 1 THEN regr_slope(clean_ms, lap) END AS slope_ms_per_lap
FROM laps
GROUP BY ALL
