-- Every page with its record array, which is null unless the page is usable.
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM api_pages
), located AS (
    SELECT *,
           CASE entity
               WHEN 'drivers' THEN json_extract(document, '$.MRData.DriverTable.Drivers')
               WHEN 'constructors' THEN json_extract(document, '$.MRData.ConstructorTable.Constructors')
               ELSE json_extract(document, '$.MRData.RaceTable.Races')
           END AS found
    FROM documents
)
SELECT * EXCLUDE (found), CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS elements
FROM located
