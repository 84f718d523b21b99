SELECT row_number() OVER (ORDER BY year > 2023, result_id) AS result_key, result_id, year,
       points::DOUBLE AS points, if(year > 2023, 2, 1) AS load_no
FROM described_results
