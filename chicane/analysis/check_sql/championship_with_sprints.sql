WITH scores AS (
    SELECT driver_id, year, points AS in_race, NULL AS in_sprint FROM described_results
    UNION ALL
    SELECT driverid, year, NULL, try_cast(points::VARCHAR AS DECIMAL(6, 2))
    FROM (SELECT DISTINCT * FROM sprint_results)
    JOIN races USING (raceid)
    JOIN drivers USING (driverid)
    JOIN constructors USING (constructorid)
),
totals AS (
    SELECT driver_id, year, coalesce(sum(in_race), 0) AS race, coalesce(sum(in_sprint), 0) AS sprint
    FROM scores
    GROUP BY ALL
)
SELECT driver_id, year, race::DOUBLE AS race_points, sprint::DOUBLE AS sprint_points,
       (race + sprint)::DOUBLE AS total_points,
       rank() OVER (PARTITION BY year ORDER BY race + sprint DESC) AS championship_rank,
       rank() OVER (PARTITION BY year ORDER BY race DESC) AS rank_without_sprints
FROM totals
