-- uses: parsed_pages
SELECT page_id, search_id, unnest(range(len(items)))::INT AS item_no, unnest(items) AS item
FROM (SELECT page_id, search_id, json_extract(page, '$.items[*]') AS items FROM parsed_pages)
