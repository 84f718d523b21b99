SELECT DISTINCT raceid AS race_id, driverid AS driver_id, lap, time AS time_text, ms AS lap_ms
FROM lap_times LEFT JOIN lap_time_values ON text = time
