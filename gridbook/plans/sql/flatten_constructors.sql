SELECT element ->> 'constructorId' AS constructor_id,
       element ->> 'url' AS url,
       element ->> 'name' AS name,
       element ->> 'nationality' AS nationality
FROM {{parts/elements}}
WHERE entity = 'constructors' AND constructor_id <> ''
QUALIFY row_number() OVER (PARTITION BY constructor_id ORDER BY season, page_id, place) = 1
