-- Every loaded result with its dimensions' columns. Status and circuit may be unknown.
SELECT f.*, driver_id, forename, surname, forename || ' ' || surname AS driver_name,
       d.nationality AS driver_nationality,
       constructor_id, c.name AS constructor_name, c.nationality AS constructor_nationality,
       race_id, year, round, race_date, r.name AS race_name,
       circuit_id, t.name AS circuit_name, country AS circuit_country, status
FROM fact_race_results f
JOIN dim_driver d USING (driver_key)
JOIN dim_constructor c USING (constructor_key)
JOIN dim_race r USING (race_key)
LEFT JOIN dim_circuit t USING (circuit_key)
LEFT JOIN dim_status USING (status_key)
