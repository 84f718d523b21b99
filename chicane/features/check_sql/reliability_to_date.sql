SELECT result_id, driver_key, year, race_date, status, f.status_category, is_finished, races_so_far,
       finishes_so_far, reliability_rate
FROM season_features f
