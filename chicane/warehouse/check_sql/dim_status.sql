SELECT row_number() OVER (ORDER BY statusid) AS status_key, statusid AS status_id, status FROM statuses
