SELECT f.*, teammate_finish_delta FROM season_features f LEFT JOIN teammate_delta USING (driver_key, race_key)
