SELECT b.*, avg(points) OVER (season ROWS 4 PRECEDING) AS rolling_form_index,
       c.status_category, 1 - is_dnf AS is_finished,
       count(*) OVER season AS races_so_far, (sum(1 - is_dnf) OVER season)::BIGINT AS finishes_so_far,
       round_even(finishes_so_far / races_so_far * 100 * 10, 0) / 10 AS reliability_rate,
       grid - position_order AS grid_delta,
       CASE WHEN grid > 0 THEN avg(grid - position_order) FILTER (grid > 0) OVER season END AS grid_delta_running_avg
FROM results_base b JOIN status_category c USING (result_id)
WINDOW season AS (PARTITION BY driver_key, year ORDER BY race_date NULLS LAST, result_id)
