SELECT grouping(year, constructor_name, circuit_country)::INTEGER AS grouping_level, year, constructor_name,
       circuit_country, count(*) AS entries, count(DISTINCT driver_name) AS drivers, sum(points)::DOUBLE AS points,
       count(*) FILTER (finish_position = 1) AS wins, count(*) FILTER (finish_position <= 3) AS podiums,
       count(*) FILTER (status_category <> 'Finished') AS dnfs
FROM flat_view
GROUP BY CUBE (year, constructor_name, circuit_country)
HAVING count(*) > 0
