SELECT year, count(DISTINCT round) AS races_count, max(race_date) AS last_race FROM dim_race GROUP BY ALL
