WITH totals (rank_scope, driver_name, ranking_points, points) AS (
    SELECT 'filtered', driver_name, sum(points)::DOUBLE, sum(points)::DOUBLE
    FROM flat_view WHERE year = 2024 GROUP BY ALL
    UNION ALL
    SELECT 'all', driver_name, sum(points)::DOUBLE, (sum(points) FILTER (year = 2024))::DOUBLE
    FROM flat_view GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (PARTITION BY rank_scope ORDER BY ranking_points DESC NULLS LAST, driver_name) = 1
