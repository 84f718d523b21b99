WITH placed AS (
    SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place FROM documents
), strings AS (
    SELECT
        doc_id,
        place,
        hex(bytes[place : place]) AS byte,
        if(place + 399 <= octet_length(bytes), md5_number(bytes[place : place + 399]), NULL) AS digest
    FROM placed
), starts AS (
    SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeated FROM strings
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(byte) FILTER (removed) AS n_removed,
    count(byte) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
