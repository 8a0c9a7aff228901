-- With a driver's places listed best first and closed by a worst possible one, the better record is the smaller list.
WITH records AS (
    SELECT series_id, year, driver_id, sum(points) AS points, count(*) FILTER (position_order = 1) AS wins,
           list_append(
               list(position_order::BIGINT ORDER BY position_order) FILTER (position_order IS NOT NULL), 9999999999
           ) AS places
    FROM {{parts/entries}}
    WHERE driver_id IS NOT NULL
    GROUP BY series_id, year, driver_id
)
SELECT * EXCLUDE (places),
       rank() OVER (PARTITION BY series_id, year ORDER BY points DESC, places)::INTEGER AS rank,
       count(*) OVER (PARTITION BY series_id, year, points) > 1 AS level_on_points
FROM records
