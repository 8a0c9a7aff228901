WITH records AS (
    SELECT entity, season, element, count(*) OVER (PARTITION BY entity, season) AS records
    FROM {{parts/elements}}
    WHERE entity IN ('drivers', 'constructors')
), fields AS (
    SELECT entity, season, records, unnest(map_entries(try_cast(element AS MAP(VARCHAR, VARCHAR)))) AS pair
    FROM records
)
SELECT entity, season, pair.key AS field, count(*) AS present, count(pair.value) AS filled, records,
       CASE entity
           WHEN 'drivers' THEN field IN (
               'driverId', 'permanentNumber', 'code', 'url', 'givenName', 'familyName', 'dateOfBirth', 'nationality'
           )
           ELSE field IN ('constructorId', 'url', 'name', 'nationality')
       END AS declared
FROM fields
GROUP BY entity, season, field, records
