SELECT series_id, year,
       row_number() OVER (PARTITION BY series_id, year ORDER BY sum(points) DESC, driver)::INTEGER AS rank,
       driver, sum(points) AS points, count(*) FILTER (position_order = 1) AS wins
FROM {{parts/entries}}
GROUP BY series_id, year, driver
ORDER BY year, series_id, rank
