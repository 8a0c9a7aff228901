SELECT * FROM {{team_summary}}
ORDER BY team
