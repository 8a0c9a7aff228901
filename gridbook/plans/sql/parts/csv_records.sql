-- The lines that fit their header, as a map from column name to text or null.
WITH split AS {{parts/csv_fields}}
SELECT l.file_id, l.line_no, l.entity, map(h.fields, list_transform(l.fields, lambda f: nullif(f, ''))) AS field
FROM split l
JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
WHERE l.line_no > 1 AND l.line <> '' AND len(l.fields) = len(h.fields)
