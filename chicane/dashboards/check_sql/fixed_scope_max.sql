SELECT result_id, driver_name, finish_position,
       max(driver_name) FILTER (finish_position = 1) OVER () AS max_winner_name
FROM flat_view
