SELECT row_number() OVER (ORDER BY year, round, result_id)::INTEGER AS place,
       result_id, forename, surname, year, race_name, position, points::DOUBLE AS points
FROM described_results
WHERE surname = 'Zelvorin'
QUALIFY place <= 10
