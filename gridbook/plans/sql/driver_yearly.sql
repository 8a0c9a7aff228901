SELECT driver, year, sum(points) AS points, avg(position_order) AS avg_finish, count(*) AS entries
FROM {{parts/entries}}
GROUP BY driver, year
ORDER BY driver, year
