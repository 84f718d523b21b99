SELECT constructor_name, year, surname, forename, result_id, round, status, f.status_category, reliability_rate
FROM season_features f
QUALIFY row_number() OVER (
    PARTITION BY constructor_name, year, surname ORDER BY driver_key DESC, race_date DESC NULLS FIRST, result_id DESC
) = 1
