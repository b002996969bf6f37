-- uses: phrase_books
SELECT category,
    row_number() OVER (
        PARTITION BY category ORDER BY round(rating, 9) DESC, books DESC, phrase)::INT AS place,
    phrase, books, rating
FROM (
    SELECT category, phrase, count(*) AS books, avg(rating) AS rating FROM phrase_books GROUP BY ALL
)
WHERE books >= 3
QUALIFY place <= 10
