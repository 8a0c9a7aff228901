SELECT year, team, driver, count(*) AS entries, sum(points) AS points,
       count(*) FILTER (position_order = 1) AS wins, count(*) FILTER (position_order <= 3) AS podiums,
       count(DISTINCT race_id) AS race_count
FROM {{parts/entries}}
GROUP BY CUBE (year, team, driver)
HAVING count(*) > 0
