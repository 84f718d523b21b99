SELECT driver_name, year, sum(points)::DOUBLE AS points
FROM flat_view
WHERE year BETWEEN 2020 AND 2024 AND driver_name <> 'Guest Entrant'
GROUP BY ALL
