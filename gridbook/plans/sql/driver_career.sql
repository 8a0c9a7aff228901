SELECT * EXCLUDE (last_year) FROM {{driver_analysis}}
