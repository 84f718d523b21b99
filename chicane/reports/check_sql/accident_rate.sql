SELECT constructor_id, constructor_name, year, total_entries, accidents, accident_rate_pct FROM team_outcomes
