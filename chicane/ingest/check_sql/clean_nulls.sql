SELECT resultid, raceid, driverid, constructorid, statusid, grid, positionorder, laps,
       CASE WHEN NOT isnan(points) THEN points END AS points,
       nullif(regexp_replace(
           COLUMNS(['number', 'position', 'positiontext', 'time', 'milliseconds', 'fastestlap', 'rank',
                    'fastestlaptime', 'fastestlapspeed']),
           '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), '')
FROM results
