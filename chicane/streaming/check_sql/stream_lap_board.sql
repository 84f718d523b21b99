SELECT race_id, driver_id, count(*) AS laps_seen, max(lap) AS last_lap, last(position ORDER BY lap) AS position,
       min(ms) AS best_lap_ms, first(lap ORDER BY ms, lap) FILTER (ms IS NOT NULL) AS best_lap,
       sum(ms)::BIGINT AS total_ms
FROM distinct_laps
GROUP BY ALL
