WITH renamed AS (SELECT *, circuitref AS circuit_ref FROM circuits)
SELECT row_number() OVER (ORDER BY circuitid) AS circuit_key, circuitid AS circuit_id,
       nullif(regexp_replace(COLUMNS(['circuit_ref', 'name', 'location', 'country']),
                             '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), ''),
       nullif(COLUMNS(['lat', 'lng']), 'NaN'::DOUBLE),
       CASE WHEN regexp_full_match(alt, ' *[+-]?\d+ *') THEN try_cast(alt AS INTEGER) END AS alt
FROM renamed
