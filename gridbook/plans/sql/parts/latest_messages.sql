-- The latest published message of each result.
SELECT * FROM result_feed
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC, message_id DESC) = 1
