-- uses: rating_updates, phrase_books
WITH updates AS (
    SELECT isbn13, rating
    FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY isbn13 ORDER BY fetched_at DESC, record_id DESC) = 1
), rerated AS (
    SELECT phrase, title, isbn13, category,
        avg(if(u.rating > 0, (v.rating + u.rating) / 2, v.rating)) AS new_rating
    FROM described_hits v JOIN updates u USING (isbn13)
    WHERE v.rating IS NOT NULL
    GROUP BY ALL
)
SELECT phrase, category, count(*) AS books, count(new_rating) AS updated_books,
    avg(b.rating) AS old_rating, avg(coalesce(new_rating, b.rating)) AS rating
FROM phrase_books b LEFT JOIN rerated USING (phrase, title, isbn13, category)
GROUP BY ALL
