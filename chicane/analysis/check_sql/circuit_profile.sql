SELECT circuit_id, circuit_name, count(DISTINCT race_id) AS race_count, count(*) AS entries,
       avg((c.status_category <> 'Finished')::INTEGER) AS dnf_rate,
       avg(if(position_order = 1, 1, 0)) FILTER (grid = 1) AS pole_win_rate,
       avg(abs(grid - position_order)) FILTER (grid > 0) AS avg_places_changed,
       nullif(corr(grid, position_order) FILTER (grid > 0), 'NaN'::DOUBLE) AS grid_finish_corr
FROM classified_results c
WHERE circuit_id IS NOT NULL
GROUP BY ALL
