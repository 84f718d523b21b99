SELECT constructor_name, status_category, count(*) AS dnfs,
       (sum(count(*)) OVER (PARTITION BY constructor_name))::BIGINT AS total_dnfs
FROM flat_view
WHERE year BETWEEN 2020 AND 2024 AND status_category <> 'Finished'
GROUP BY constructor_name, status_category
