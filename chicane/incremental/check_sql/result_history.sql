SELECT result_id, (count(revision_id) OVER history)::INTEGER AS version, revision_id, issued_at AS valid_from,
       lead(issued_at) OVER history AS valid_to, position_order, points, status_id, deleted AS is_deleted,
       valid_to IS NULL AND NOT deleted AS is_current
FROM result_versions
WINDOW history AS (PARTITION BY result_id ORDER BY issued_at NULLS FIRST, revision_id)
