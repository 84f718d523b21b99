SELECT DISTINCT resultid AS result_id, text AS lap_text, ms AS lap_ms, round_even(ms / 60, 0) / 1000 AS minutes
FROM results JOIN lap_time_values ON text = fastestlaptime
