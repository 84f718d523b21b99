SELECT result_id, race_key, driver_key, constructor_key, status_key, grid, position, position_order, points,
       fastest_lap_ms
FROM fact_race_results
