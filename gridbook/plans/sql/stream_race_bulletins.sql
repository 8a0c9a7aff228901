WITH gaps AS (
    SELECT *, lag(published_at) OVER (PARTITION BY race_id ORDER BY published_at) AS previous
    FROM (SELECT DISTINCT message_id, race_id, result_id, published_at, received_at FROM result_feed)
), numbered AS (
    SELECT *, count(*) FILTER (epoch_us(published_at) - epoch_us(previous) > 30 * 60 * 1000000)
                  OVER (PARTITION BY race_id ORDER BY published_at) AS bulletin
    FROM gaps
)
SELECT race_id, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS messages,
       count(DISTINCT result_id) AS result_count, max(received_at) AS delivered_at
FROM numbered
GROUP BY race_id, bulletin
