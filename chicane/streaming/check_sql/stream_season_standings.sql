SELECT driver_id, year, count(*) AS entries, sum(points)::DOUBLE AS points,
       count(*) FILTER (position_order = 1) AS wins, count(*) FILTER (position_order <= 3) AS podiums,
       max(round) AS last_round
FROM described_results
GROUP BY ALL
