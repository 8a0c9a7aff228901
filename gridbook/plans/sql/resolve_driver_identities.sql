WITH RECURSIVE named AS (
    SELECT driver_id, date_of_birth, replace(lower(forename || surname), ' ', '') AS name FROM drivers
), pairs AS (
    -- DuckDB's levenshtein counts bytes, so each possible place of the edit is tried instead.
    SELECT a.driver_id, b.driver_id AS other, a.name AS x, b.name AS y, unnest(range(length(a.name) + 1)) AS n
    FROM named a JOIN named b USING (date_of_birth)
), links AS (
    SELECT DISTINCT driver_id, other
    FROM pairs
    WHERE left(x, n) = left(y, n) AND (x[n + 2:] = y[n + 2:] OR x[n + 2:] = y[n + 1:] OR x[n + 1:] = y[n + 2:])
), reached (origin, driver_id) AS (
    SELECT driver_id, driver_id FROM drivers
    UNION
    SELECT origin, other FROM reached JOIN links USING (driver_id)
), ids AS (
    SELECT driver_id, min(origin) AS person_id FROM reached GROUP BY driver_id
)
SELECT driver_id, person_id, count(*) OVER person AS id_count,
       coalesce(sum(sum(points)) OVER person, 0) AS person_points
FROM ids LEFT JOIN results USING (driver_id)
GROUP BY driver_id, person_id
WINDOW person AS (PARTITION BY person_id)
