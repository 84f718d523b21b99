-- The mean is worked out in integers, in hundredths, rounding halves away from zero.
WITH seasons AS (
    SELECT driver_id, forename, surname, year, count(*) AS races_completed,
           sum(grid::BIGINT - position_order) AS gained, nullif(count(position_order), 0) AS placed
    FROM described_results
    WHERE grid > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (gained, placed),
       sign(gained) * ((200 * abs(gained) + placed) // (2 * placed)) / 100 AS avg_positions_gained
FROM seasons
WHERE races_completed >= 5
