-- uses: phrase_books, yearly_counts
SELECT phrase, coalesce(matches, 0)::BIGINT AS match_count,
    coalesce(volumes, 0)::BIGINT AS volume_count, coalesce(books, 0) AS books,
    coalesce(categories, 0) AS categories, rating
FROM (SELECT DISTINCT phrase FROM volume_hits)
LEFT JOIN (
    SELECT phrase, sum(match_count) AS matches, sum(volume_count) AS volumes
    FROM yearly_counts GROUP BY ALL
) USING (phrase)
LEFT JOIN (
    SELECT phrase, count(*) AS books, count(DISTINCT category) AS categories, avg(rating) AS rating
    FROM phrase_books GROUP BY ALL
) USING (phrase)
