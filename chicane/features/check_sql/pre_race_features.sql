WITH dated AS (
    SELECT result_id, driver_id, constructor_id, year, race_date, points::DOUBLE AS points, c.status_category AS class
    FROM classified_results c
    WHERE race_date IS NOT NULL
),
recent AS (
    SELECT own.result_id, earlier.points
    FROM dated own JOIN dated earlier USING (driver_id, year)
    WHERE earlier.race_date < own.race_date
    QUALIFY row_number() OVER (PARTITION BY own.result_id ORDER BY earlier.race_date DESC, earlier.result_id DESC) <= 5
)
SELECT result_id, count(*) OVER driver AS prior_starts,
       (SELECT avg(points) FROM recent WHERE recent.result_id = dated.result_id) AS prior_form,
       avg((class = 'Finished')::INTEGER) OVER driver AS prior_finish_rate,
       avg(points) OVER team AS team_prior_points,
       avg((class = 'Mechanical')::INTEGER) OVER team AS team_prior_failure_rate
FROM dated
WINDOW driver AS (PARTITION BY driver_id, year ORDER BY race_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       team AS (PARTITION BY constructor_id, year ORDER BY race_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
