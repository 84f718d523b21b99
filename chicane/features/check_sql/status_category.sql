WITH classed AS (
    SELECT DISTINCT resultid AS result_id, status, positionorder, CASE
        WHEN regexp_matches(status, '(?s)^Finished$|^\+.*Lap') THEN 'Finished'
        WHEN status IN ('Accident', 'Collision', 'Collision damage', 'Spun off') THEN 'Accident'
        WHEN status IN ('107% Rule', 'Did not prequalify', 'Did not qualify', 'Disqualified', 'Driver unwell',
                        'Excluded', 'Eye injury', 'Fatal accident', 'Illness', 'Injured', 'Injury', 'Not classified',
                        'Not restarted', 'Physical', 'Safety', 'Safety concerns', 'Underweight', 'Withdrew')
            THEN 'Other'
        ELSE 'Mechanical'
    END AS class
    FROM results LEFT JOIN statuses USING (statusid)
)
SELECT result_id, status, class AS status_category,
       if(class IN ('Mechanical', 'Other'), 'Mechanical/Other', class) AS status_category_bi,
       if(positionorder = 1, 1, 0) AS is_win, if(positionorder <= 3, 1, 0) AS is_podium,
       if(class <> 'Finished', 1, 0) AS is_dnf, if(class IN ('Mechanical', 'Other'), 1, 0) AS is_mechanical
FROM classed
