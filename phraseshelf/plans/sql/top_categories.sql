-- uses: described_hits
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS place, category,
    count(*) AS total, count(DISTINCT isbn13) AS books, count(DISTINCT phrase) AS phrases
FROM described_hits
WHERE decade IS NOT NULL
GROUP BY category
QUALIFY place <= 10
