SELECT constructor_id, name, sum(points) AS total_points
FROM results JOIN constructors USING (constructor_id)
GROUP BY ALL
ORDER BY total_points DESC NULLS LAST, constructor_id
