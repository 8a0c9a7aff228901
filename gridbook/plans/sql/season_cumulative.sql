SELECT series_id, year, round, driver,
       sum(points) OVER (PARTITION BY series_id, year, driver ORDER BY round) AS total_points
FROM {{parts/round_cells}}
