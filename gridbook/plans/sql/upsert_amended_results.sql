WITH latest AS (
    SELECT * EXCLUDE (message_id, published_at, received_at) FROM {{parts/latest_messages}}
), different AS (
    SELECT * FROM latest EXCEPT SELECT * FROM results
)
SELECT *, 'unchanged' AS action FROM results ANTI JOIN different USING (result_id)
UNION ALL SELECT *, 'updated' FROM different SEMI JOIN results USING (result_id)
UNION ALL SELECT *, 'inserted' FROM different ANTI JOIN results USING (result_id)
