WITH entries AS (
    SELECT * FROM {{parts/entries}} WHERE driver_id IS NOT NULL
), totals AS (
    SELECT r.series_id, r.year, r.round, e.driver_id, sum(e.points) AS total
    FROM (SELECT DISTINCT series_id, year, round FROM entries) r
    JOIN entries e ON e.series_id = r.series_id AND e.year = r.year AND e.round <= r.round
    GROUP BY ALL
), leaders AS (
    SELECT series_id, year, round, first(driver_id ORDER BY total DESC, driver_id) AS leader_id,
           max(total) AS leader_points, max(total) - list(total ORDER BY total DESC)[2] AS margin
    FROM totals
    GROUP BY series_id, year, round
)
SELECT *,
       coalesce(leader_id <> lag(leader_id) OVER (PARTITION BY series_id, year ORDER BY round), false) AS lead_changed
FROM leaders
