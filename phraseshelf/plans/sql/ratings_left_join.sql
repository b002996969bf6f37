-- uses: scored_pairs
SELECT phrase, title, isbn13, category, rating AS volume_rating, matched, reader_rating, score
FROM scored_pairs
