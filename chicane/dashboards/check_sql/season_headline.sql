WITH totals AS (
    SELECT year, driver_name, sum(points) AS total FROM flat_view WHERE points IS NOT NULL GROUP BY ALL
)
SELECT year, driver_name AS leader, total::DOUBLE AS leader_points,
       (total - lead(total) OVER standings)::DOUBLE AS points_gap, races_count AS total_races
FROM totals JOIN season_calendar USING (year)
WINDOW standings AS (PARTITION BY year ORDER BY total DESC, driver_name)
QUALIFY row_number() OVER standings = 1
