SELECT file_id, line_no,
       field['driver_id'] AS driver_id,
       try_cast(regexp_extract(field['number'], '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER) AS number,
       field['code'] AS code,
       field['url'] AS url,
       field['forename'] AS forename,
       field['surname'] AS surname,
       try_cast(regexp_extract(field['dateOfBirth'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS date_of_birth,
       field['nationality'] AS nationality
FROM {{parts/csv_records}}
WHERE entity = 'drivers'
