WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(whole, '[#*$%&|<>]') AS symbols,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT *, if(count(*) OVER ahead = 8, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), starts AS (
    SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM phrases
), repeated AS (
    SELECT doc_id FROM starts QUALIFY bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(symbols) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words
FROM texts
