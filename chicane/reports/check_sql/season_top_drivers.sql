SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_points DESC, forename, surname)::INTEGER AS place
FROM season_standings
WHERE total_points IS NOT NULL
QUALIFY place <= 5
