SELECT DISTINCT series_id, year FROM {{parts/entries}}
ORDER BY year DESC, series_id
