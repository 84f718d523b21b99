SELECT result_id, driver_key, forename, surname, constructor_key, constructor_name, race_key, year, round,
       race_date, grid, position_order, points::DOUBLE AS points, status
FROM classified_results
