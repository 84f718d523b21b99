WITH names AS (
    SELECT r.year, forename || ' ' || surname AS driver_name,
           count(*) AS warehouse_entries,
           count(v.result_id) AS extract_entries,
           count(*) FILTER (status_key IS NULL) AS lost_status,
           count(*) FILTER (status_key IS NOT NULL AND circuit_key IS NULL) AS lost_circuit,
           0::BIGINT AS unexplained,
           coalesce(sum(f.points), 0)::DOUBLE AS warehouse_points,
           coalesce(sum(v.points), 0)::DOUBLE AS extract_points
    FROM fact_race_results f
    JOIN dim_race r USING (race_key)
    JOIN dim_driver USING (driver_key)
    LEFT JOIN flat_view v ON v.result_id = f.result_id
    GROUP BY 1, 2
)
SELECT *,
       rank() OVER (PARTITION BY year ORDER BY warehouse_points DESC) AS warehouse_rank,
       if(extract_entries > 0, rank() OVER (PARTITION BY year, extract_entries > 0 ORDER BY extract_points DESC), NULL)
           AS extract_rank
FROM names
