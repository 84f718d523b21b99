WITH feed AS (
    SELECT DISTINCT revisionid, issued_at, deleted, date_diff('microsecond', issued_at, received_at) / 1e6 AS delay
    FROM result_revisions
)
SELECT issued_at::DATE AS issue_day, count(*) AS revisions, count(*) FILTER (deleted) AS removals,
       count(*) FILTER (delay > 3600) AS late_revisions, max(delay) AS max_delay_seconds
FROM feed
GROUP BY ALL
