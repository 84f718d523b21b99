-- The first delivery of each result and every revision, each once.
SELECT DISTINCT resultid AS result_id, raceid AS race_id, driverid AS driver_id, constructorid AS constructor_id, grid,
       positionorder AS position_order, points, laps, statusid AS status_id, revisionid AS revision_id, issued_at,
       coalesce(deleted, false) AS deleted
FROM (FROM results UNION ALL BY NAME FROM result_revisions)
