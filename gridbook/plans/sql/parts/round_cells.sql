-- Every driver of a season at every round that had an entry, with the points scored there.
WITH entries AS {{parts/entries}}
SELECT series_id, year, round, driver, coalesce(sum(points), 0) AS points
FROM (SELECT DISTINCT series_id, year, round FROM entries)
JOIN (SELECT DISTINCT series_id, year, driver FROM entries) USING (series_id, year)
LEFT JOIN entries USING (series_id, year, round, driver)
GROUP BY series_id, year, round, driver
