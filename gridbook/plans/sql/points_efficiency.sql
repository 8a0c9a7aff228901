SELECT driver_id, forename, surname, sum(points) / count(*) AS points_efficiency
FROM results JOIN drivers USING (driver_id)
GROUP BY ALL
ORDER BY points_efficiency DESC NULLS LAST, driver_id
