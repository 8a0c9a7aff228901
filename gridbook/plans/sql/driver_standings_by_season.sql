SELECT series_id, year, driver_id, forename, surname, sum(points) AS total_points, count(*) AS races_entered
FROM results JOIN races USING (race_id) JOIN drivers USING (driver_id)
GROUP BY ALL
ORDER BY year, series_id, total_points DESC NULLS LAST, driver_id
