SELECT page_id, series_id, entity, season, page_no, body AS payload
FROM api_pages
WHERE http_status = 200 AND body <> ''
