SELECT result_id, driver_name, driver_nationality, constructor_name, constructor_nationality, circuit_name,
       circuit_country, year, round, race_date, race_name, grid, position_order AS finish_position, points, laps,
       status, status_category_bi AS status_category, if(grid > 0, grid - position_order, NULL) AS grid_delta
FROM classified_results
WHERE circuit_id IS NOT NULL
