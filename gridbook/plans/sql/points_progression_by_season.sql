SELECT result_id, series_id, year, driver_id, forename, surname, round, name AS race_name,
       sum(points) OVER (PARTITION BY driver_id, series_id, year ORDER BY round, result_id) AS cumulative_points
FROM results JOIN races USING (race_id) JOIN drivers USING (driver_id)
