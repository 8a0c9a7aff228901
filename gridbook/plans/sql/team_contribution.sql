SELECT *, sum(points) OVER stack - points AS stack_start, sum(points) OVER stack AS stack_end
FROM (SELECT team, year, driver, sum(points) AS points FROM {{parts/entries}} GROUP BY team, year, driver)
WINDOW stack AS (PARTITION BY team, year ORDER BY driver)
