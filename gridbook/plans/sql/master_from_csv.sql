WITH kept AS (
    SELECT entity, field,
           field[CASE entity WHEN 'drivers' THEN 'driver_id' WHEN 'constructors' THEN 'constructor_id'
                             WHEN 'races' THEN 'race_id' ELSE 'result_id' END] AS id,
           map(map_keys(field),
               list_transform(map_values(field), lambda f: regexp_extract(f, '^(-?[0-9]+)(\.[0-9]+)?$', 1))) AS whole
    FROM {{parts/csv_records}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY file_id, line_no) = 1
)
SELECT r.id AS result_id,
       try_cast(r.whole['race_id'] AS BIGINT) AS race_id,
       r.field['driver_id'] AS driver_id,
       r.field['constructor_id'] AS constructor_id,
       try_cast(r.whole['number'] AS INTEGER) AS number,
       try_cast(r.whole['grid'] AS INTEGER) AS grid,
       try_cast(r.whole['position'] AS INTEGER) AS position,
       r.field['position_text'] AS position_text,
       try_cast(r.whole['position_order'] AS INTEGER) AS position_order,
       coalesce(try_cast(regexp_extract(r.field['points'], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS points,
       try_cast(r.whole['laps'] AS INTEGER) AS laps,
       r.field['status'] AS status,
       try_cast(ra.whole['series_id'] AS BIGINT) AS series_id,
       try_cast(ra.whole['year'] AS INTEGER) AS year,
       try_cast(ra.whole['round'] AS INTEGER) AS round,
       ra.field['name'] AS race_name,
       try_cast(regexp_extract(ra.field['date'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS date,
       coalesce(d.field['forename'] || ' ' || d.field['surname'], 'Unknown Driver') AS driver,
       coalesce(c.field['name'], 'Unknown Team') AS team
FROM kept r
JOIN kept ra ON ra.entity = 'races' AND ra.id = r.field['race_id']
LEFT JOIN kept d ON d.entity = 'drivers' AND d.id = r.field['driver_id']
LEFT JOIN kept c ON c.entity = 'constructors' AND c.id = r.field['constructor_id']
WHERE r.entity = 'results'
