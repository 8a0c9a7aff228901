SELECT series_id, year, round, list(driver ORDER BY driver) AS drivers, list(points ORDER BY driver) AS points
FROM {{parts/round_cells}}
GROUP BY series_id, year, round
