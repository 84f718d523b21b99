WITH cars AS (
    SELECT qualify_id, race_id, driver_id, constructor_id,
           least(if(q1_ms > 0, q1_ms, NULL), if(q2_ms > 0, q2_ms, NULL), if(q3_ms > 0, q3_ms, NULL)) AS best_ms
    FROM fact_qualifying
    JOIN dim_race USING (race_key)
    JOIN dim_driver USING (driver_key)
    JOIN dim_constructor USING (constructor_key)
)
SELECT *, 100::DOUBLE * (best_ms - min(best_ms) OVER race) / min(best_ms) OVER race AS gap_pct,
       best_ms - (
           SELECT min(mate.best_ms) FROM cars mate
           WHERE mate.race_id = own.race_id AND mate.constructor_id = own.constructor_id
             AND mate.driver_id <> own.driver_id
       ) AS teammate_gap_ms
FROM cars own
WINDOW race AS (PARTITION BY race_id)
