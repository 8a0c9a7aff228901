SELECT driver_id, forename, surname, round, name AS race_name,
       sum(points) OVER (PARTITION BY driver_id ORDER BY round, race_id, result_id) AS cumulative_points
FROM results JOIN races USING (race_id) JOIN drivers USING (driver_id)
