-- uses: parsed_pages
SELECT *,
    CASE
        WHEN coalesce(body, '') = '' THEN 'missing'
        WHEN page IS NULL THEN 'malformed'
        WHEN (page ->> '$.error') IS NOT NULL THEN 'error'
        WHEN coalesce(json_array_length(page, '$.items'), 0) = 0 THEN 'end'
        ELSE 'ok' END AS page_status,
    if(page_status = 'ok', json_array_length(page, '$.items'), 0)::INT AS item_count
FROM parsed_pages
