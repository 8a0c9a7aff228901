-- Every CSV line as a list of unquoted fields.
SELECT file_id, line_no, entity, line,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
       ) AS fields
FROM csv_lines
