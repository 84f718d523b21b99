WITH entries AS (
    SELECT constructor_id, year, points, false AS revised FROM described_results
    UNION ALL
    SELECT constructor_id, year, try_cast(points::VARCHAR AS DECIMAL(6, 2)), true
    FROM result_upsert
    JOIN dim_race USING (race_id)
    JOIN dim_driver USING (driver_id)
    JOIN dim_constructor USING (constructor_id)
)
SELECT constructor_id, year,
       count(*) FILTER (NOT revised) AS entries_before,
       coalesce(sum(e.points) FILTER (NOT revised), 0)::DOUBLE AS points_before,
       count(*) FILTER (revised) AS entries,
       coalesce(sum(e.points) FILTER (revised), 0)::DOUBLE AS points
FROM entries e
GROUP BY ALL
