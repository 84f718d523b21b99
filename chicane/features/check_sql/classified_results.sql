SELECT r.*, c.status_category, c.status_category_bi
FROM described_results r JOIN status_category c USING (result_id)
WHERE status_key IS NOT NULL
