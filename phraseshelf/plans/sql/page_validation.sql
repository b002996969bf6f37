-- uses: classified_pages
SELECT page_id, search_id, page_status, item_count,
    if(page_status IN ('ok', 'end'), page ->> '$.totalItems', NULL)::INT AS total_items,
    row_number() OVER (PARTITION BY search_id, start_index ORDER BY page_id) > 1 AS refetched
FROM classified_pages
