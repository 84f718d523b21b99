WITH changes AS (
    SELECT l.race_id, l.driver_id, l.position, earlier.position::BIGINT - l.position AS change,
           EXISTS (FROM pit_stops p WHERE raceid = l.race_id AND driverid = l.driver_id AND p.lap = l.lap) AS pitted
    FROM distinct_laps l
    LEFT JOIN distinct_laps earlier
        ON earlier.race_id = l.race_id AND earlier.driver_id = l.driver_id AND earlier.lap = l.lap::BIGINT - 1
)
SELECT race_id, driver_id, count(*) AS laps, count(*) FILTER (position = 1) AS laps_led,
       coalesce(sum(change) FILTER (change > 0 AND NOT pitted), 0)::BIGINT AS places_gained,
       coalesce(sum(-change) FILTER (change < 0 AND NOT pitted), 0)::BIGINT AS places_lost,
       coalesce(sum(change) FILTER (pitted), 0)::BIGINT AS pit_lap_change
FROM changes
GROUP BY ALL
