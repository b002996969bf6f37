-- uses: phrase_popularity
WITH weighed AS (
    SELECT phrase, match_count, books, rating,
        round((coalesce(books * rating, 0) + 5 * sum(books * rating) OVER () / sum(books) OVER ())
            / (books + 5), 9) AS weighted_rating
    FROM phrase_popularity
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY match_count DESC) AS frequency_rank,
        rank() OVER (ORDER BY weighted_rating DESC) AS rating_rank
    FROM weighed
)
SELECT *, rank() OVER (ORDER BY frequency_rank + rating_rank) AS popularity_rank FROM ranked
