WITH title_keys AS (
    SELECT title,
        trim(regexp_replace(lower(split_part(title, '(', 1)), '[^\pL\p{Nd}]+', ' ', 'g'))
            AS title_key
    FROM (SELECT title FROM volume_hits UNION SELECT title FROM reader_ratings)
),
unmatched AS (
    SELECT DISTINCT title, isbn13 FROM volume_hits ANTI JOIN reader_ratings USING (isbn13)
    WHERE isbn13 IS NOT NULL
),
rated AS (
    SELECT title_key, rating FROM reader_ratings JOIN title_keys USING (title)
    WHERE rating > 0 AND title_key <> ''
)
SELECT title, isbn13, title_key, count(*) AS candidates, avg(rating) AS reader_rating
FROM unmatched JOIN title_keys USING (title) JOIN rated USING (title_key)
GROUP BY ALL
