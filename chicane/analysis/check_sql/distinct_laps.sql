-- Each lap once. Its time is null unless it is above zero.
SELECT DISTINCT raceid AS race_id, driverid AS driver_id, lap, position, ms
FROM lap_times LEFT JOIN lap_time_values ON text = time AND ms > 0
