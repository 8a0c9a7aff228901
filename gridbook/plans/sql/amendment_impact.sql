WITH sides AS (
    SELECT 'before' AS side, race_id, driver_id, points FROM results
    UNION ALL (
        SELECT 'before', race_id, driver_id, points FROM result_feed ANTI JOIN results USING (result_id)
        QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at, message_id) = 1
    )
    UNION ALL SELECT 'after', race_id, driver_id, points FROM results ANTI JOIN result_feed USING (result_id)
    UNION ALL SELECT 'after', race_id, driver_id, points FROM {{parts/latest_messages}}
), ranked AS (
    SELECT series_id, year, side, driver_id, sum(coalesce(points, 0)) AS total,
           row_number() OVER (PARTITION BY series_id, year, side ORDER BY total DESC, driver_id) AS place
    FROM sides JOIN races USING (race_id)
    WHERE driver_id IS NOT NULL
    GROUP BY series_id, year, side, driver_id
    QUALIFY place <= 3
), tops AS (
    SELECT series_id, year,
           coalesce(list(driver_id ORDER BY place) FILTER (side = 'before'), []) AS top_before,
           coalesce(list(driver_id ORDER BY place) FILTER (side = 'after'), []) AS top_after,
           coalesce(list(total ORDER BY place) FILTER (side = 'before'), []) AS points_before,
           coalesce(list(total ORDER BY place) FILTER (side = 'after'), []) AS points_after
    FROM ranked
    GROUP BY ALL
)
SELECT *, top_before[1] IS DISTINCT FROM top_after[1] AS leader_changed FROM tops WHERE top_before <> top_after
