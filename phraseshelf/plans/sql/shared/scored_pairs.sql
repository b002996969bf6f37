-- uses: described_hits
SELECT v.*, r.isbn13 IS NOT NULL AS matched, r.rating AS reader_rating,
    if(r.rating > 0, (v.rating + r.rating) / 2, v.rating) AS score
FROM described_hits v LEFT JOIN reader_ratings r ON v.isbn13 = r.isbn13
WHERE v.rating IS NOT NULL
