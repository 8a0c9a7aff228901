SELECT circuit_id, count(DISTINCT race_id) AS race_count, count(DISTINCT race_name) AS name_count, count(*) AS entries,
       avg((NOT classified)::INTEGER) AS unclassified_rate,
       avg((position_order IS NOT DISTINCT FROM 1)::INTEGER) FILTER (grid = 1) AS pole_win_rate,
       avg(abs(grid - position_order)) FILTER (classified AND grid > 0) AS avg_places_changed
FROM (SELECT *, coalesce(regexp_full_match(position_text, '[0-9]+'), false) AS classified FROM {{parts/entries}})
WHERE circuit_id IS NOT NULL
GROUP BY circuit_id
