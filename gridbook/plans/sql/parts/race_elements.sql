-- The races named on calendar and result pages, with their keys.
SELECT *, series_id * 1000000 + year * 100 + round AS race_id
FROM (
    SELECT *,
           try_cast(regexp_extract(element ->> 'season', '^[0-9]{4}$') AS INTEGER) AS year,
           try_cast(regexp_extract(element ->> 'round', '^[0-9]{1,2}$') AS INTEGER) AS round
    FROM {{parts/elements}}
    WHERE entity IN ('races', 'results')
)
