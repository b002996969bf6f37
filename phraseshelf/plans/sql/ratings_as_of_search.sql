-- uses: page_volumes, rating_updates
WITH books AS (
    SELECT search_id, phrase, searched_at, title, isbn13, category, avg(rating) AS own
    FROM page_volumes JOIN searches USING (search_id)
    WHERE title IS NOT NULL AND isbn13 IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT b.*, u.rating AS theirs
    FROM books b LEFT JOIN rating_updates u ON u.isbn13 = b.isbn13 AND fetched_at <= searched_at
    QUALIFY row_number() OVER (
        PARTITION BY search_id, b.title, b.isbn13, category ORDER BY fetched_at DESC, record_id DESC
    ) = 1
)
SELECT search_id, category, phrase, count(*) AS books,
    count(*) FILTER (theirs > 0) AS reader_rated_books,
    avg(if(theirs > 0, (own + theirs) / 2, own)) AS rating
FROM pairs
GROUP BY ALL
