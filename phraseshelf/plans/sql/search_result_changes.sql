-- uses: page_volumes
WITH results AS (
    SELECT search_id, list(isbn13) AS books, list({isbn13: isbn13, rating: rating}) AS rated_books
    FROM (
        SELECT search_id, isbn13, max(rating) AS rating
        FROM page_volumes WHERE isbn13 IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
steps AS (
    SELECT search_id, phrase, lag(search_id) OVER w AS previous_search_id,
        len(books) AS size, len(lag(books) OVER w) AS previous_size,
        len(list_intersect(books, lag(books) OVER w)) AS kept,
        len(list_intersect(rated_books, lag(rated_books) OVER w)) AS unchanged
    FROM searches JOIN results USING (search_id)
    WINDOW w AS (PARTITION BY phrase ORDER BY searched_at, search_id)
)
SELECT search_id, phrase, previous_search_id, size - kept AS added,
    previous_size - kept AS dropped, kept, kept - unchanged AS rerated
FROM steps
WHERE previous_search_id IS NOT NULL
