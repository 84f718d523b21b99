SELECT row_number() OVER (ORDER BY result_id) AS result_key, race_key, driver_key, constructor_key, status_key,
       r.* EXCLUDE (race_id, driver_id, constructor_id, status_id)
FROM (SELECT DISTINCT * FROM converted_results) r
JOIN dim_race USING (race_id)
JOIN dim_driver USING (driver_id)
JOIN dim_constructor USING (constructor_id)
LEFT JOIN dim_status USING (status_id)
