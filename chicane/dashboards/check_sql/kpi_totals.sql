SELECT count(*) FILTER (status_category <> 'Finished') AS dnfs, count(*) FILTER (finish_position <= 3) AS podiums,
       sum(points)::DOUBLE AS total_points, count(*) FILTER (finish_position = 1) AS wins
FROM flat_view
WHERE year BETWEEN 2020 AND 2024
