SELECT driver_name, count(*) AS n, min(grid_delta) AS min_delta, quantile_cont(grid_delta, 0.25) AS q1,
       quantile_cont(grid_delta, 0.5) AS median, quantile_cont(grid_delta, 0.75) AS q3, max(grid_delta) AS max_delta
FROM flat_view
WHERE grid_delta IS NOT NULL
GROUP BY ALL
