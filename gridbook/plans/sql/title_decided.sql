WITH scored AS (
    SELECT series_id, year, round, driver_id, sum(coalesce(points, 0)) AS points
    FROM results JOIN races USING (race_id)
    WHERE driver_id IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT series_id, year, driver_id AS leader_id, sum(points) AS leader_points,
           max(max(points)) OVER (PARTITION BY series_id, year) AS max_race_points
    FROM scored
    GROUP BY series_id, year, driver_id
    QUALIFY row_number() OVER (PARTITION BY series_id, year ORDER BY sum(points) DESC, driver_id) = 1
), totals AS (
    SELECT series_id, year, run.round, driver_id, sum(if(scored.round <= run.round, points, 0)) AS total
    FROM (SELECT DISTINCT series_id, year, round FROM scored) AS run JOIN scored USING (series_id, year)
    GROUP BY ALL
), leads AS (
    SELECT leaders.*, round,
           max(total) FILTER (driver_id = leader_id) - coalesce(max(total) FILTER (driver_id <> leader_id), 0) AS margin
    FROM leaders JOIN totals USING (series_id, year)
    GROUP BY ALL
), compared AS (
    SELECT leads.*, count(*) FILTER (races.round > leads.round)::INTEGER AS remaining
    FROM leads JOIN races USING (series_id, year)
    GROUP BY ALL
)
SELECT series_id, year, leader_id, leader_points, max_race_points,
       min(round) FILTER (margin > max_race_points * remaining) AS decided_round,
       arg_min(remaining, round) FILTER (margin > max_race_points * remaining) AS races_to_spare
FROM compared
GROUP BY ALL
