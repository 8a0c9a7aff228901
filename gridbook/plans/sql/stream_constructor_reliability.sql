WITH firsts AS (
    SELECT * FROM result_feed QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY received_at, message_id) = 1
), windowed AS (
    SELECT *, to_timestamp((floor(epoch(published_at) / 604800) - unnest(range(4))) * 604800) AS window_start
    FROM firsts
    WHERE constructor_id IS NOT NULL
)
SELECT window_start, constructor_id, count(*) AS entries,
       count(*) FILTER (regexp_full_match(position_text, '[0-9]+')) AS finished,
       finished / count(*) * 100 AS reliability_score
FROM windowed
GROUP BY window_start, constructor_id
