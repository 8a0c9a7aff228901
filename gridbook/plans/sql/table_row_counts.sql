SELECT 'drivers' AS table_name, count(*) AS row_count FROM drivers
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'results', count(*) FROM results
