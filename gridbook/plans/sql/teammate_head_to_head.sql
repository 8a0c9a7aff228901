WITH cars AS (
    SELECT * FROM {{parts/entries}}
    WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL AND position_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, constructor_id, driver_id ORDER BY position_order, result_id) = 1
)
SELECT a.series_id, a.year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS meetings,
       count(*) FILTER (a.position_order < b.position_order) AS a_ahead,
       count(*) FILTER (b.position_order < a.position_order) AS b_ahead,
       count(*) FILTER (0 < a.grid AND a.grid < b.grid) AS a_started_ahead,
       count(*) FILTER (0 < b.grid AND b.grid < a.grid) AS b_started_ahead,
       sum(a.points) AS a_points, sum(b.points) AS b_points
FROM cars a
JOIN cars b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
