-- uses: page_volumes
WITH latest AS (
    SELECT phrase, search_id FROM searches SEMI JOIN page_volumes USING (search_id)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY searched_at DESC, search_id DESC) = 1
)
SELECT phrase, title, isbn13, category, rating, published_date, search_id
FROM latest JOIN page_volumes USING (search_id)
UNION ALL
SELECT *, NULL FROM volume_hits ANTI JOIN latest USING (phrase)
