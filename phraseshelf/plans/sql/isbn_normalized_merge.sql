-- uses: described_hits, normal_isbns, numbered_readers
SELECT title, isbn13, category, normal_isbn, count(reader_isbn) > 0 AS matched,
    avg(if(r.rating > 0, (v.rating + r.rating) / 2, v.rating)) AS rating
FROM described_hits v
JOIN normal_isbns ON id = isbn13
LEFT JOIN numbered_readers r ON reader_isbn = normal_isbn
WHERE v.rating IS NOT NULL
GROUP BY ALL
