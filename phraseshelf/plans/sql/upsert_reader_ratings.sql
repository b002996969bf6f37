-- uses: rating_updates
WITH updates AS (
    SELECT title, isbn10, isbn13, rating
    FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY isbn13 ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM reader_ratings ANTI JOIN updates USING (isbn13)
UNION ALL
SELECT *, 'updated' FROM updates SEMI JOIN reader_ratings USING (isbn13)
UNION ALL
SELECT *, 'inserted' FROM updates ANTI JOIN reader_ratings USING (isbn13)
