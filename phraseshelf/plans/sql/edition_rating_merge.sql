-- uses: described_hits, identifier_groups
WITH readers AS (
    SELECT coalesce(by13.group_id, by10.group_id) AS reader_work, rating
    FROM reader_ratings
    LEFT JOIN identifier_groups by13 ON by13.identifier = isbn13
    LEFT JOIN identifier_groups by10 ON by10.identifier = isbn10
)
SELECT title, isbn13, category, group_id AS work, count(reader_work) > 0 AS matched,
    avg(if(r.rating > 0, (v.rating + r.rating) / 2, v.rating)) AS rating
FROM described_hits v
LEFT JOIN identifier_groups ON identifier = isbn13
LEFT JOIN readers r ON reader_work = group_id
WHERE v.rating IS NOT NULL
GROUP BY ALL
