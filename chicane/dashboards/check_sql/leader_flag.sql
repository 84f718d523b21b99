SELECT driver_name, sum(v.points)::DOUBLE AS points,
       if(row_number() OVER (ORDER BY sum(v.points) DESC NULLS LAST, driver_name) = 1, count(*), 0) AS is_leader
FROM flat_view v
WHERE year = 2024
GROUP BY driver_name
