WITH fetched AS {{flatten_results}}
SELECT *, 'fetched' AS origin FROM fetched
UNION ALL
SELECT *, 'stored' FROM results WHERE race_id // 100 NOT IN (SELECT race_id // 100 FROM fetched)
