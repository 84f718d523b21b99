WITH entries AS (
    SELECT constructor_name, 'rate_' || year AS heading, (status_category = 'Mechanical/Other')::INTEGER AS failed
    FROM flat_view
    WHERE year BETWEEN 2019 AND 2024
)
PIVOT entries ON heading IN ('rate_2019', 'rate_2020', 'rate_2021', 'rate_2022', 'rate_2023', 'rate_2024')
USING avg(failed)
