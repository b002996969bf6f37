-- uses: described_hits
SELECT ['cell', 'category', 'decade', 'all'][grouping(category, decade) + 1] AS grain,
    category, decade, count(*) AS hits, count(DISTINCT isbn13) AS books,
    avg(rating) AS volume_rating
FROM described_hits
WHERE decade IS NOT NULL
GROUP BY CUBE (category, decade)
HAVING count(*) > 0
