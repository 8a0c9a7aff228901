-- Every result record, with a null result_id if it has no key.
WITH cars AS (
    SELECT * EXCLUDE (element),
           unnest(json_extract(element, '$.Results[*]')) AS car,
           generate_subscripts(json_extract(element, '$.Results[*]'), 1) AS car_no
    FROM {{parts/race_elements}}
    WHERE entity = 'results'
), placed AS (
    SELECT *, try_cast(regexp_extract(car ->> 'position', '^[0-9]{1,9}$') AS INTEGER) AS position FROM cars
)
SELECT season, page_id, row_number() OVER (PARTITION BY page_id ORDER BY place, car_no)::INTEGER AS record_no,
       series_id || '_' || year || '_' || round || '_' || position AS result_id,
       race_id,
       car ->> '$.Driver.driverId' AS driver_id,
       car ->> '$.Constructor.constructorId' AS constructor_id,
       try_cast(regexp_extract(car ->> 'number', '^[0-9]{1,9}$') AS INTEGER) AS number,
       try_cast(regexp_extract(car ->> 'grid', '^[0-9]{1,9}$') AS INTEGER) AS grid,
       position,
       car ->> 'positionText' AS position_text,
       position AS position_order,
       try_cast(regexp_extract(car ->> 'points', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS points,
       try_cast(regexp_extract(car ->> 'laps', '^[0-9]{1,9}$') AS INTEGER) AS laps,
       car ->> 'status' AS status
FROM placed
