WITH owners AS (
    SELECT race_id AS raceid, driver_id AS driverid, year, arg_min(constructor_id, result_id) AS constructor_id
    FROM described_results
    GROUP BY ALL
),
counted AS (
    SELECT constructor_id, year, ms, ms - median(ms) OVER (PARTITION BY raceid) AS excess
    FROM (SELECT DISTINCT * FROM pit_stops)
    JOIN lap_time_values ON text = duration
    JOIN owners USING (raceid, driverid)
    WHERE ms > 0
)
SELECT constructor_id, year, count(*) AS stops, min(ms) AS best_ms, median(ms) AS median_ms,
       median(excess) AS median_excess_ms, count(*) FILTER (excess > 5000) AS slow_stops
FROM counted
GROUP BY ALL
