-- uses: scored_pairs
SELECT *, count(*) OVER (PARTITION BY decade, category) AS decade_books
FROM (
    SELECT isbn13, title, category, published_date,
        avg(score) OVER (PARTITION BY isbn13) AS rating, decade
    FROM scored_pairs
    WHERE pub_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY isbn13 ORDER BY pub_year, published_date, title, category) = 1
)
