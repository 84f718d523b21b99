SELECT driver_id, d.forename || ' ' || d.surname AS driver_name, count(result_id) AS entries,
       count(DISTINCT year) AS seasons, count(DISTINCT constructor_id) AS teams,
       min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (position_order = 1) AS wins, count(*) FILTER (position_order <= 3) AS podiums,
       count(*) FILTER (grid = 1) AS poles, coalesce(sum(points), 0)::DOUBLE AS total_points,
       wins / nullif(entries, 0) AS win_rate, podiums / nullif(entries, 0) AS podium_rate
FROM dim_driver d LEFT JOIN described_results USING (driver_id)
GROUP BY driver_id, d.forename, d.surname
