-- uses: phrase_books
WITH own AS (SELECT * FROM described_hits WHERE phrase = 'thalen voric'),
categories AS (
    SELECT category, count(*) AS books, avg(b.rating) AS rating,
        first(title ORDER BY round(b.rating, 9) DESC, title)
            FILTER (b.rating IS NOT NULL) AS best_title
    FROM (SELECT DISTINCT phrase, title, isbn13, category FROM own)
    LEFT JOIN phrase_books b USING (phrase, title, isbn13, category)
    GROUP BY ALL
), decades AS (
    SELECT category, count(*) AS top_decade_total,
        try_cast(regexp_extract(published_date, '[0-9]{4}') AS INT) // 10 * 10 AS top_decade
    FROM own
    WHERE top_decade IS NOT NULL
    GROUP BY ALL
)
SELECT category, books, rating, best_title, top_decade, top_decade_total
FROM categories LEFT JOIN decades USING (category)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY top_decade_total DESC, top_decade) = 1
