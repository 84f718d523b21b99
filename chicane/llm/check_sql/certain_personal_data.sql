WITH matches AS (
    SELECT
        doc_id,
        regexp_extract_all(whole, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
        regexp_extract_all(whole, '[0-9]+(\.[0-9]+){3}') AS ips,
        [regexp_extract_all(reverse(card), '[0-9]')::INTEGER[]
            FOR card IN regexp_extract_all(whole, '[0-9]([\x20-]?[0-9])+')] AS cards,
        [regexp_extract_all(phone, '[0-9]')
            FOR phone IN regexp_extract_all(whole, '\+[0-9][\x20().0-9-]+[0-9]')] AS phones
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
)
SELECT
    doc_id,
    len(emails) AS n_email,
    len([ip FOR ip IN ips IF list_max(string_split(ip, '.')::DOUBLE[]) <= 255]) AS n_ip,
    len([
        digits FOR digits IN cards
        IF len(digits) BETWEEN 14 AND 19
            AND list_sum([if(place % 2 = 1, d, 2 * d % 10 + d // 5) FOR d, place IN digits]) % 10 = 0
    ]) AS n_card,
    len([digits FOR digits IN phones IF len(digits) BETWEEN 10 AND 15]) AS n_phone
FROM matches
