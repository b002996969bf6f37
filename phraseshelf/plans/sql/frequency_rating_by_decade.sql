-- uses: scored_pairs, yearly_counts
SELECT phrase, decade, coalesce(matches, 0)::BIGINT AS match_count, coalesce(books, 0) AS books,
    rating
FROM (
    SELECT phrase, decade, sum(match_count) AS matches
    FROM yearly_counts SEMI JOIN volume_hits USING (phrase) GROUP BY ALL
) FULL JOIN (
    SELECT phrase, decade, count(*) AS books, avg(rating) AS rating
    FROM (
        SELECT phrase, decade, title, isbn13, category, avg(score) AS rating
        FROM scored_pairs WHERE decade IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
) USING (phrase, decade)
