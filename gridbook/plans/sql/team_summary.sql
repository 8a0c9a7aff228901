SELECT team, count(*) AS entries, sum(points) AS total_points, count(*) FILTER (position_order = 1) AS wins,
       count(*) FILTER (status IS NULL OR NOT regexp_matches(lower(status), 'finished|x lap')) AS dnf_count,
       dnf_count / count(*) * 100 AS dnf_rate
FROM {{parts/entries}}
GROUP BY team
ORDER BY team
