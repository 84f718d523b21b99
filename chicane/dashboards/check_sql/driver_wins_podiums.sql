SELECT driver_name, count(*) FILTER (finish_position = 1) AS wins, count(*) FILTER (finish_position <= 3) AS podiums
FROM flat_view
WHERE year BETWEEN 2020 AND 2024
GROUP BY ALL
ORDER BY podiums DESC, driver_name
LIMIT 12
