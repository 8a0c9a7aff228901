WITH sizes AS (
    SELECT series_id, year, count(DISTINCT round) AS rounds, count(DISTINCT driver) AS driver_count
    FROM {{parts/entries}}
    GROUP BY series_id, year
)
SELECT series_id, year, rounds, driver_count, driver AS leader, points AS leader_points, wins AS leader_wins
FROM sizes JOIN {{season_standings}} USING (series_id, year)
WHERE rank = 1
ORDER BY year DESC, series_id
