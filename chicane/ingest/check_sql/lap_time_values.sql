-- Every distinct time text in the history that is readable, with its milliseconds.
WITH texts AS (
    SELECT time AS text FROM lap_times
    UNION SELECT duration FROM pit_stops
    UNION SELECT fastestlaptime FROM results
    UNION SELECT unnest([q1, q2, q3]) FROM qualifying
),
readable AS (
    SELECT text, string_split('0:' || regexp_replace(text, '[\pZ\t-\r\x85]', '', 'g'), ':') AS parts
    FROM texts
    WHERE regexp_full_match(regexp_replace(text, '[\pZ\t-\r\x85]', ' ', 'g'),
                            ' *([+-]?\d+ *: *)?[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),
exact AS (
    SELECT text, (try_cast(parts[-2] AS DOUBLE) * 60 + try_cast(parts[-1] AS DOUBLE)) * 1000 AS value FROM readable
)
SELECT text, try_cast(round_even(value, 0) AS INTEGER) AS ms FROM exact WHERE ms IS NOT NULL
