-- uses: parsed_pages
SELECT page_id, search_id, start_index, fetched_at,
    (page ->> '$.totalItems')::INT AS total_items,
    coalesce(json_array_length(page, '$.items'), 0) AS item_count
FROM parsed_pages
WHERE (page ->> '$.totalItems') IS NOT NULL
