WITH renamed AS (SELECT *, constructorref AS constructor_ref FROM constructors)
SELECT row_number() OVER (ORDER BY constructorid) AS constructor_key, constructorid AS constructor_id,
       nullif(regexp_replace(COLUMNS(['constructor_ref', 'name', 'nationality']),
                             '^[\pZ\t-\r\x85]*(\\N)?[\pZ\t-\r\x85]*$', ''), '')
FROM renamed
