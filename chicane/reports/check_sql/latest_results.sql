SELECT result_id, year, round, driver_name, constructor_name, position, points::DOUBLE AS points
FROM described_results
ORDER BY year DESC, round DESC, result_id DESC
LIMIT 10
