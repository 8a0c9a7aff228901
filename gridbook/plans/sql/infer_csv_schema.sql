WITH header AS (
    SELECT file_id, entity, unnest(fields) AS column_name, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM {{parts/csv_fields}}
    WHERE line_no = 1
), cells AS (
    SELECT header.*, r.line_no, r.field[column_name] AS value
    FROM header LEFT JOIN {{parts/csv_records}} r USING (file_id)
)
SELECT file_id, column_name, entity, column_no,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, 'NaN|-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count(try_cast(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) = count(value)
                THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled_values,
       count(line_no) - count(value) AS empty_values
FROM cells
GROUP BY file_id, column_name, entity, column_no
