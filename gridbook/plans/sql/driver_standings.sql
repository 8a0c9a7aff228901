SELECT driver_id, forename, surname, sum(points) AS total_points, count(*) AS races_entered
FROM results JOIN drivers USING (driver_id)
GROUP BY ALL
ORDER BY total_points DESC NULLS LAST, driver_id
