SELECT 'repeated_driver' AS kind, race_id, driver_id AS member_id, count(*) AS entries,
       min(result_id) AS first_result_id, sum(points)::DOUBLE AS total_points
FROM described_results GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'large_team', race_id, constructor_id, count(*), min(result_id), sum(points)::DOUBLE
FROM described_results GROUP BY ALL HAVING count(*) > 2
