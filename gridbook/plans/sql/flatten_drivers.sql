SELECT * EXCLUDE (season, page_id, place)
FROM {{parts/driver_records}}
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY season, page_id, place) = 1
