SELECT constructor_name, sum(points)::DOUBLE AS points FROM flat_view WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
