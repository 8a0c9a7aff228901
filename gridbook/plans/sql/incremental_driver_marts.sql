WITH standing AS (
    SELECT driver_id, position, points FROM {{parts/latest_messages}}
    UNION ALL
    SELECT driver_id, position, points FROM results ANTI JOIN result_feed USING (result_id)
)
SELECT driver_id, forename, surname, sum(points) AS total_points, count(*) AS races_entered,
       count(*) FILTER (position = 1) AS wins, sum(points) / count(*) AS points_efficiency,
       avg(position) AS avg_position, stddev_samp(position) AS position_variance
FROM standing JOIN drivers USING (driver_id)
GROUP BY driver_id, forename, surname
