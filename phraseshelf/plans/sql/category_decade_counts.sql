-- uses: described_hits
SELECT phrase, decade, category, count(*) AS total,
    count(*) / sum(count(*)) OVER (PARTITION BY phrase, decade) AS share
FROM described_hits
WHERE decade IS NOT NULL
GROUP BY phrase, decade, category
