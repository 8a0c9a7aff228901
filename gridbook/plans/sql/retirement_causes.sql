SELECT constructor_id, coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS cause, count(*) AS retirements,
       count(*) / sum(count(*)) OVER (PARTITION BY constructor_id) AS share, median(laps) AS median_laps
FROM results
WHERE constructor_id IS NOT NULL AND NOT coalesce(regexp_full_match(position_text, '[0-9]+'), false)
GROUP BY constructor_id, cause
