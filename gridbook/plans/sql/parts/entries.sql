-- The results of known races, with missing points as 0 and with display names.
SELECT r.* REPLACE (coalesce(r.points, 0) AS points),
       ra.series_id, ra.year, ra.round, ra.name AS race_name, ra.date, ra.circuit_id,
       coalesce(d.forename || ' ' || d.surname, 'Unknown Driver') AS driver,
       coalesce(c.name, 'Unknown Team') AS team
FROM results r
JOIN races ra ON ra.race_id = r.race_id
LEFT JOIN drivers d ON d.driver_id = r.driver_id
LEFT JOIN constructors c ON c.constructor_id = r.constructor_id
