SELECT driver, max(year) AS last_year, count(*) AS entries, sum(points) AS total_points,
       count(*) FILTER (position_order = 1) AS wins, count(*) FILTER (position_order <= 3) AS podiums
FROM {{parts/entries}}
GROUP BY driver
ORDER BY last_year DESC, driver
