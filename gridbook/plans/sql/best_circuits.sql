SELECT *, row_number() OVER (PARTITION BY driver ORDER BY points DESC, race_name)::INTEGER AS rank
FROM (
    SELECT driver, race_name, sum(points) AS points, avg(position_order) AS avg_finish
    FROM {{parts/entries}}
    WHERE race_name IS NOT NULL
    GROUP BY driver, race_name
)
QUALIFY rank <= 10
