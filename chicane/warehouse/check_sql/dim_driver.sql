WITH renamed AS (SELECT *, driverref AS driver_ref FROM drivers)
SELECT row_number() OVER (ORDER BY driverid) AS driver_key, driverid AS driver_id,
       nullif(regexp_replace(COLUMNS(['driver_ref', 'code', 'forename', 'surname', 'nationality']),
                             '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), ''),
       CASE WHEN regexp_full_match(dob, ' *\d{4}-\d\d-\d\d *') AND trim(dob) >= '0001'
            THEN try_cast(dob AS DATE) END AS dob
FROM renamed
