WITH tried AS (
    SELECT book_id, bool_or(fetch_error IS NULL) AS done FROM rating_records GROUP BY ALL
),
open_ids AS (
    SELECT book_id, done, book_id - row_number() OVER (ORDER BY book_id) AS run
    FROM (SELECT unnest(range(min(book_id), max(book_id) + 1)) AS book_id FROM tried)
    LEFT JOIN tried USING (book_id)
    WHERE done IS NOT TRUE
)
SELECT min(book_id) AS first_id, max(book_id) AS last_id, count(done) AS failed_ids,
    count(*) - count(done) AS untried_ids
FROM open_ids
GROUP BY run
