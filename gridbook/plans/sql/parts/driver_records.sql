-- Every driver record that has a key.
SELECT season, page_id, place,
       element ->> 'driverId' AS driver_id,
       try_cast(regexp_extract(element ->> 'permanentNumber', '^[0-9]{1,9}$') AS INTEGER) AS number,
       element ->> 'code' AS code,
       element ->> 'url' AS url,
       element ->> 'givenName' AS forename,
       element ->> 'familyName' AS surname,
       try_cast(regexp_extract(element ->> 'dateOfBirth', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS date_of_birth,
       element ->> 'nationality' AS nationality
FROM {{parts/elements}}
WHERE entity = 'drivers' AND (element ->> 'driverId') <> ''
