WITH taken AS (
    SELECT series_id, season, entity, page_id,
           CASE WHEN entity = 'results' THEN len(json_extract(document, '$.MRData.RaceTable.Races[*].Results[*]'))
                ELSE len(elements) END AS records,
           try_cast(regexp_extract(document ->> '$.MRData.total', '^[0-9]{1,9}$') AS BIGINT) AS total
    FROM {{parts/pages}}
    WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, season, entity, page_no ORDER BY page_id DESC) = 1
), loads AS (
    SELECT series_id, season, entity, count(*) AS pages, sum(records)::BIGINT AS received,
           first(total ORDER BY page_id DESC) AS declared
    FROM taken
    GROUP BY series_id, season, entity
)
SELECT *,
       CASE WHEN declared < received THEN 0 ELSE declared - received END AS shortfall,
       coalesce(received >= declared, false) AS complete
FROM loads
