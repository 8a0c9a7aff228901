WITH careers AS (
    SELECT *, row_number() OVER career AS entry_no,
           constructor_id IS DISTINCT FROM lag(constructor_id) OVER career AS moved
    FROM {{parts/entries}}
    WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL
    WINDOW career AS (PARTITION BY driver_id, series_id ORDER BY year, round, result_id)
), numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY driver_id, series_id ORDER BY entry_no)::INTEGER AS stint_no
    FROM careers
)
SELECT driver_id, series_id, stint_no, constructor_id,
       lag(constructor_id) OVER (PARTITION BY driver_id, series_id ORDER BY stint_no) AS previous_constructor_id,
       arg_min(race_id, entry_no) AS first_race_id, arg_max(race_id, entry_no) AS last_race_id,
       count(*) AS entries, sum(points) AS points
FROM numbered
GROUP BY driver_id, series_id, stint_no, constructor_id
