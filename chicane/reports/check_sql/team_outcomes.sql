-- Each percentage is worked out in integers, in tenths, rounding halves up.
SELECT constructor_id, constructor_name, year, count(*) AS total_entries,
       count_if(c.status_category = 'Mechanical')::BIGINT AS mechanical_failures,
       count_if(c.status_category = 'Accident')::BIGINT AS accidents,
       count_if(c.status_category = 'Finished')::BIGINT AS finishes,
       (2000 * mechanical_failures + total_entries) // (2 * total_entries) / 10 AS mechanical_failure_rate_pct,
       (2000 * accidents + total_entries) // (2 * total_entries) / 10 AS accident_rate_pct,
       (2000 * finishes + total_entries) // (2 * total_entries) / 10 AS finish_rate_pct
FROM classified_results c
GROUP BY constructor_id, constructor_name, year
