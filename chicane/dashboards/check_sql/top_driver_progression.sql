WITH best AS (
    SELECT driver_name FROM flat_view WHERE year = 2023
    GROUP BY driver_name ORDER BY sum(points) DESC NULLS LAST, driver_name LIMIT 5
)
SELECT DISTINCT driver_name, round,
       (sum(points) OVER (PARTITION BY driver_name ORDER BY round))::DOUBLE AS running_points
FROM flat_view JOIN best USING (driver_name)
WHERE year = 2023
