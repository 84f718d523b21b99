SELECT result_id, driver_name, grid, finish_position, grid AS diagonal_reference
FROM flat_view
WHERE year = 2023 AND driver_name IN (SELECT forename || ' ' || surname FROM drivers WHERE surname = 'Zelvorin')
