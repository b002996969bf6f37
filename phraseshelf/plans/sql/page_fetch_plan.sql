-- uses: answered_pages
WITH first_answers AS (
    SELECT search_id, total_items FROM answered_pages
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY start_index, page_id) = 1
),
planned AS (
    SELECT search_id, unnest(range(0, coalesce(total_items, 1), 40))::INT AS start_index,
        phrase, total_items
    FROM searches LEFT JOIN first_answers USING (search_id)
)
SELECT *, EXISTS (
    SELECT 1 FROM answered_pages a WHERE a.search_id = p.search_id AND a.start_index = p.start_index
) AS landed
FROM planned p
