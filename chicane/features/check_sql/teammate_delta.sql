SELECT a.driver_key, race_key, a.year, a.round, a.forename, a.surname, a.constructor_name, a.position_order,
       b.driver_key AS driver_key_teammate, b.position_order AS position_order_teammate,
       b.position_order - a.position_order AS teammate_finish_delta
FROM results_base a JOIN results_base b USING (race_key, constructor_key)
WHERE a.driver_key <> b.driver_key
