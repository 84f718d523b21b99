SELECT row_number() OVER (ORDER BY raceid) AS race_key, raceid AS race_id, circuit_key, year, round,
       nullif(regexp_replace(races.name, '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), '') AS name,
       CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') AND trim(date) >= '0001'
            THEN try_cast(date AS DATE) END AS race_date
FROM races LEFT JOIN dim_circuit ON circuit_id = circuitid
