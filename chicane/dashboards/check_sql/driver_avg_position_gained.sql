SELECT driver_name, avg(grid::BIGINT - finish_position) AS avg_position_gained
FROM flat_view
WHERE year BETWEEN 2020 AND 2024 AND driver_name <> 'Guest Entrant'
GROUP BY ALL
