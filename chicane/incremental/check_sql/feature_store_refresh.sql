WITH new_base AS (
    SELECT result_id, driver_key, year, race_date, grid, position_order,
           try_cast(points::VARCHAR AS DECIMAL(6, 2))::DOUBLE AS points,
           regexp_matches(status, '(?s)^Finished$|^\+.*Lap')::INTEGER AS finished
    FROM result_upsert
    JOIN dim_race USING (race_id)
    JOIN dim_driver USING (driver_id)
    JOIN dim_constructor USING (constructor_id)
    JOIN dim_status USING (status_id)
),
touched AS (
    SELECT DISTINCT driver_key, year, true AS recomputed
    FROM (FROM new_base UNION ALL BY NAME FROM results_base)
    WHERE result_id IN (SELECT resultid FROM result_revisions)
)
SELECT result_id, driver_key, year, avg(points) OVER (season ROWS 4 PRECEDING) AS rolling_form_index,
       round_even(sum(finished) OVER season / count(*) OVER season * 100 * 10, 0) / 10 AS reliability_rate,
       CASE WHEN grid > 0 THEN avg(grid - position_order) FILTER (grid > 0) OVER season END AS grid_delta_running_avg,
       coalesce(recomputed, false) AS recomputed
FROM new_base LEFT JOIN touched USING (driver_key, year)
WINDOW season AS (PARTITION BY driver_key, year ORDER BY race_date NULLS LAST, result_id)
