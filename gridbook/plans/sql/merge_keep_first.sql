SELECT * FROM results
UNION ALL BY NAME
SELECT * FROM result_feed ANTI JOIN results USING (result_id)
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY received_at, message_id) = 1
