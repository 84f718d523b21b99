SELECT constructor_name, year, count(*) FILTER (finish_position = 1) AS wins,
       count(*) FILTER (finish_position <= 3) AS podiums
FROM flat_view
GROUP BY ALL
