WITH moments AS (
    SELECT unnest(['2017-08-27 23:00:00', '2023-04-23 23:00:00', '2024-12-31 23:00:00']::TIMESTAMP[]) AS as_of
),
versions AS (
    SELECT resultid, raceid, driverid, constructorid, positionorder, points, false AS deleted FROM results
    UNION ALL BY NAME
    SELECT * FROM result_revisions
),
standing AS (
    SELECT * FROM versions JOIN moments ON issued_at IS NULL OR issued_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, resultid ORDER BY issued_at DESC NULLS LAST, revisionid DESC) = 1
),
seasons AS (
    SELECT as_of, year, driver_id, count(*) AS entries, count(*) FILTER (positionorder = 1) AS wins,
           coalesce(sum(try_cast(points AS DECIMAL(6, 2))), 0)::DOUBLE AS points
    FROM standing
    JOIN dim_race ON race_id = raceid
    JOIN dim_driver ON driver_id = driverid
    JOIN dim_constructor ON constructor_id = constructorid
    WHERE NOT deleted AND if(race_date IS NULL, year <= year(as_of), race_date <= as_of::DATE)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY as_of, year ORDER BY points DESC) AS championship_rank FROM seasons
