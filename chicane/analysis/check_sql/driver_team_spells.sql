WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY year, round, result_id) AS in_career,
           row_number() OVER (PARTITION BY driver_id, constructor_id ORDER BY year, round, result_id) AS with_team
    FROM described_results
)
SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY min(in_career)) AS spell_no, constructor_id,
       arg_min(year, in_career) AS first_year, arg_min(round, in_career) AS first_round,
       arg_max(year, in_career) AS last_year, arg_max(round, in_career) AS last_round,
       count(*) AS entries, coalesce(sum(points), 0)::DOUBLE AS points
FROM numbered
GROUP BY driver_id, constructor_id, in_career - with_team
