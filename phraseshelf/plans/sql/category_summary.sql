-- uses: phrase_books
SELECT phrase, category, count(*) AS books, count(rating) AS rated_books, avg(rating) AS rating
FROM (SELECT DISTINCT phrase, title, isbn13, category FROM described_hits)
LEFT JOIN phrase_books USING (phrase, title, isbn13, category)
GROUP BY ALL
