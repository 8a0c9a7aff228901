SELECT driver_id, forename, surname, count(*) AS wins
FROM results JOIN drivers USING (driver_id)
WHERE position = 1
GROUP BY ALL
ORDER BY wins DESC, driver_id
