WITH expected AS (
    SELECT *, unnest(['drivers', 'constructors', 'races', 'results']) AS entity
    FROM (SELECT DISTINCT series_id, unnest(range(2018, 2025))::INTEGER AS season FROM api_pages)
), landed AS (
    SELECT * FROM {{parts/pages}} WHERE http_status = 200 AND body <> ''
), counted AS (
    SELECT series_id, season, entity,
           count(page_id) AS landed_pages,
           count(page_id) - count(elements) AS malformed_pages,
           coalesce(sum(len(elements)), 0)::BIGINT AS elements
    FROM expected LEFT JOIN landed USING (series_id, season, entity)
    GROUP BY series_id, season, entity
)
SELECT series_id, season, entity,
       CASE WHEN landed_pages = 0 THEN 'missing'
            WHEN malformed_pages > 0 THEN 'malformed'
            WHEN elements = 0 THEN 'empty'
            ELSE 'ok' END AS state,
       landed_pages, malformed_pages, elements
FROM counted
