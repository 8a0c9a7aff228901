SELECT coalesce(d.forename || ' ' || d.surname, 'Unknown Driver') AS driver,
       count(DISTINCT r.driver_id) AS driver_ids,
       coalesce(sum(points) FILTER (d.driver_id IS NOT NULL), 0) AS mart_points,
       coalesce(sum(points) FILTER (ra.race_id IS NOT NULL), 0) AS dashboard_points,
       coalesce(sum(points) FILTER (d.driver_id IS NOT NULL AND ra.race_id IS NULL), 0) AS points_without_race,
       coalesce(sum(points) FILTER (d.driver_id IS NULL AND ra.race_id IS NOT NULL), 0) AS points_without_driver
FROM results r
LEFT JOIN races ra ON ra.race_id = r.race_id
LEFT JOIN drivers d ON d.driver_id = r.driver_id
GROUP BY driver
