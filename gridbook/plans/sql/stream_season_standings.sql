SELECT *, row_number() OVER (PARTITION BY series_id, year ORDER BY points DESC, driver_id)::INTEGER AS rank
FROM (
    SELECT series_id, year, driver_id, count(*) AS entries, coalesce(sum(points), 0) AS points,
           count(*) FILTER (position_order = 1) AS wins
    FROM {{parts/latest_messages}} JOIN races USING (race_id)
    WHERE driver_id IS NOT NULL
    GROUP BY series_id, year, driver_id
)
