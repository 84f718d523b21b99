SELECT year, forename, surname, sum(points)::DOUBLE AS total_points FROM described_results GROUP BY ALL
