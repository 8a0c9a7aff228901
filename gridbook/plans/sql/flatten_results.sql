SELECT * EXCLUDE (season, page_id, record_no)
FROM {{parts/result_records}}
WHERE result_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY season, page_id, record_no) = 1
