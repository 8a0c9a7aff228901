SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, entity, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 200 AND elements IS NULL) AS unreadable,
       count(elements) AS usable
FROM {{parts/pages}}
GROUP BY hour_start, entity
