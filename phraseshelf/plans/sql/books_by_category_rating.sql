-- uses: phrase_books
SELECT *, row_number() OVER (
    PARTITION BY phrase ORDER BY category, round(rating, 9) DESC, title, isbn13) AS place
FROM phrase_books
