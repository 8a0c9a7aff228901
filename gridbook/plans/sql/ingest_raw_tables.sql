SELECT 'drivers' AS table_name, count(*) AS row_count FROM {{flatten_drivers}}
UNION ALL SELECT 'constructors', count(*) FROM {{flatten_constructors}}
UNION ALL SELECT 'races', count(*) FROM {{flatten_races}}
UNION ALL SELECT 'results', count(*) FROM {{flatten_results}}
