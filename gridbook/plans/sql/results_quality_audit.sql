WITH result_checks AS (
    SELECT race_id NOT IN (SELECT race_id FROM races) AS unknown_race,
           driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM drivers) AS unknown_driver,
           constructor_id IS NULL OR constructor_id NOT IN (SELECT constructor_id FROM constructors)
               AS unknown_constructor,
           points IS NULL AS missing_points,
           position IS NULL AS missing_position,
           count(driver_id) OVER (PARTITION BY race_id, driver_id) > 1 AS driver_twice_in_race
    FROM results
), race_checks AS (
    SELECT race_id NOT IN (SELECT race_id FROM results) AS race_without_results,
           race_id IN (SELECT race_id FROM results EXCEPT SELECT race_id FROM results WHERE position = 1)
               AS race_without_winner
    FROM races
), verdicts AS (
    SELECT * FROM (UNPIVOT result_checks ON COLUMNS(*) INTO NAME check_name VALUE fails)
    UNION ALL
    SELECT * FROM (UNPIVOT race_checks ON COLUMNS(*) INTO NAME check_name VALUE fails)
    UNION ALL
    SELECT 'driver_without_results', NOT EXISTS (FROM results r WHERE r.driver_id = d.driver_id) FROM drivers d
    UNION ALL
    SELECT 'constructor_without_results', NOT EXISTS (FROM results r WHERE r.constructor_id = c.constructor_id)
    FROM constructors c
)
SELECT check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows FROM verdicts GROUP BY check_name
