SELECT driver_name, sum(points)::DOUBLE AS points
FROM flat_view
WHERE year BETWEEN 2020 AND 2024
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, driver_name
LIMIT 15
