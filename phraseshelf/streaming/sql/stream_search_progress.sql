-- uses: answered_pages
SELECT s.search_id, phrase, count(page_id) AS timely_pages,
    coalesce(sum(item_count), 0)::BIGINT AS timely_items, min(fetched_at) AS first_page_at
FROM searches s LEFT JOIN answered_pages p ON p.search_id = s.search_id
    AND fetched_at BETWEEN searched_at AND searched_at + INTERVAL 60 SECOND
GROUP BY ALL
