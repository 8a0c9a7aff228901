WITH RECURSIVE mates AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS mate
    FROM results a JOIN results b USING (race_id, constructor_id)
    WHERE a.driver_id <> b.driver_id
), reached (origin, driver_id) AS (
    -- The lowest id of a network reaches all of it without passing a lower one.
    SELECT DISTINCT driver_id, driver_id FROM results WHERE driver_id IS NOT NULL
    UNION
    SELECT origin, mate FROM reached JOIN mates USING (driver_id) WHERE mate > origin
), members AS (
    SELECT driver_id, min(origin) AS network_id FROM reached GROUP BY driver_id
)
SELECT driver_id, count(mate) AS teammates, network_id, count(*) OVER (PARTITION BY network_id) AS network_size
FROM members LEFT JOIN mates USING (driver_id)
GROUP BY driver_id, network_id
