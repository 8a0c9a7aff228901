SELECT race_id, series_id, year, round,
       element ->> '$.Circuit.circuitId' AS circuit_id,
       element ->> 'raceName' AS name,
       try_cast(regexp_extract(element ->> 'date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS date
FROM {{parts/race_elements}}
WHERE entity = 'races' AND race_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY season, page_id, place) = 1
