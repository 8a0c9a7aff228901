SELECT DISTINCT team FROM {{parts/entries}}
ORDER BY team
