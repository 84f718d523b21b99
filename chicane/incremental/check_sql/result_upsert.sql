SELECT * EXCLUDE (issued_at, deleted)
FROM result_versions
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY issued_at DESC NULLS LAST, revision_id DESC) = 1
    AND NOT deleted
