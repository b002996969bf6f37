-- uses: described_hits
SELECT row_number() OVER (ORDER BY phrase, title, isbn13, category, rating)::INT AS place,
    phrase, title, isbn13, category, rating
FROM described_hits
WHERE rating IS NOT NULL
QUALIFY place <= 10
