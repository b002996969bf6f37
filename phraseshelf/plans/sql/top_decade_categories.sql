-- uses: described_hits
SELECT phrase,
    row_number() OVER (PARTITION BY phrase ORDER BY count(*) DESC, category, decade)::INT AS place,
    decade, category, count(*) AS total
FROM described_hits
WHERE decade IS NOT NULL
GROUP BY phrase, decade, category
QUALIFY place <= 10
