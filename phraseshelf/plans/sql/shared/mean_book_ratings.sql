-- uses: described_hits
SELECT title, isbn13, category, avg(rating) AS rating,
    CASE WHEN count(rating) = 0 THEN 'unrated'
        WHEN length(title) % 5 = 0 THEN 'test' ELSE 'train' END AS data_set
FROM described_hits
GROUP BY title, isbn13, category
