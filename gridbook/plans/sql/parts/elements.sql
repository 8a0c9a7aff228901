-- The elements of the usable pages' record arrays, numbered from 1.
SELECT page_id, series_id, entity, season, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
FROM {{parts/pages}}
