-- uses: normal_isbns, numbered_readers
SELECT row_number() OVER queue AS place, isbn AS isbn13, title, hits,
    sum(hits) OVER queue / sum(hits) OVER () AS covered_share
FROM (
    SELECT normal_isbn AS isbn, min(title) AS title, count(*) AS hits
    FROM volume_hits JOIN normal_isbns ON id = isbn13
    WHERE normal_isbn IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM numbered_readers r WHERE reader_isbn = normal_isbn AND r.rating > 0)
    GROUP BY ALL
)
WINDOW queue AS (ORDER BY hits DESC, isbn)
