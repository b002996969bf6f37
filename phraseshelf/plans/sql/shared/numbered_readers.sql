-- uses: normal_isbns
SELECT coalesce(a.normal_isbn, b.normal_isbn) AS reader_isbn, rating
FROM reader_ratings
LEFT JOIN normal_isbns a ON a.id = isbn13
LEFT JOIN normal_isbns b ON b.id = isbn10
