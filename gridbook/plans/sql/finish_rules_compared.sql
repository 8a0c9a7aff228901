WITH tested AS (
    SELECT constructor_id,
           coalesce(regexp_full_match(position_text, '[0-9]+'), false) AS by_text,
           coalesce(regexp_matches(lower(status), 'finished|x lap'), false) AS by_status,
           coalesce(regexp_full_match(lower(status), 'finished|lapped|\+[0-9]+ laps?'), false) AS by_flag
    FROM results
    WHERE constructor_id IS NOT NULL
)
SELECT constructor_id, count(*) AS entries,
       count(*) FILTER (by_text) AS classified,
       count(*) FILTER (by_status) AS status_finished,
       count(*) FILTER (by_flag) AS running,
       count(*) FILTER (by_text::INTEGER + by_status::INTEGER + by_flag::INTEGER IN (1, 2)) AS disputed
FROM tested
GROUP BY constructor_id
