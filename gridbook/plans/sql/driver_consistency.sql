SELECT driver_id, forename, surname, avg(position) AS avg_position, stddev_samp(position) AS position_variance
FROM results JOIN drivers USING (driver_id)
WHERE position IS NOT NULL
GROUP BY driver_id, forename, surname
ORDER BY round(position_variance, 11) NULLS FIRST, driver_id
