WITH judged AS (
    SELECT *, row_number() OVER arrival AS claim, first_value(driver_id) OVER arrival AS first_driver_id
    FROM {{parts/result_records}}
    WINDOW arrival AS (PARTITION BY result_id ORDER BY season, page_id, record_no)
)
SELECT page_id, record_no, result_id, driver_id,
       CASE WHEN result_id IS NULL THEN 'no_key'
            WHEN driver_id IS NOT DISTINCT FROM first_driver_id THEN 'repeat'
            ELSE 'collision' END AS reason,
       CASE WHEN result_id IS NOT NULL THEN first_driver_id END AS kept_driver_id
FROM judged
WHERE result_id IS NULL OR claim > 1
