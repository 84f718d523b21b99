SELECT constructor_name, 1 - count(*) FILTER (status_category = 'Mechanical/Other') / count(*) AS finish_rate
FROM flat_view
WHERE year BETWEEN 2019 AND 2024
GROUP BY ALL
