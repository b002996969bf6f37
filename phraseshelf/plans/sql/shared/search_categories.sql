-- uses: page_volumes
SELECT search_id, category, phrase, searched_at, count(*) AS books, avg(rating) AS rating
FROM (
    SELECT search_id, v.title, isbn13, category,
        avg(if(r.rating > 0, (v.rating + r.rating) / 2, v.rating)) AS rating
    FROM page_volumes v LEFT JOIN reader_ratings r USING (isbn13)
    WHERE v.title IS NOT NULL AND isbn13 IS NOT NULL AND category IS NOT NULL
        AND v.rating IS NOT NULL
    GROUP BY ALL
) JOIN searches USING (search_id)
GROUP BY ALL
