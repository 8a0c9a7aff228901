SELECT series_id, year, constructor_id, constructors.name, sum(points) AS total_points
FROM results JOIN races USING (race_id) JOIN constructors USING (constructor_id)
GROUP BY ALL
ORDER BY year, series_id, total_points DESC NULLS LAST, constructor_id
