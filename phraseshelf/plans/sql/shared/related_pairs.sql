-- uses: found_books
SELECT a.phrase AS phrase_a, b.phrase AS phrase_b, count(*) AS shared_books,
    count(*) / (a.books + b.books - count(*)) AS similarity
FROM found_books a JOIN found_books b ON a.isbn13 = b.isbn13 AND a.phrase < b.phrase
GROUP BY a.phrase, b.phrase, a.books, b.books
HAVING shared_books >= 3 AND similarity >= 0.5
