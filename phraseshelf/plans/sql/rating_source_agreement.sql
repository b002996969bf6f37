WITH measured AS (
    SELECT category, count(*) AS books, avg(own) AS volume_rating, avg(theirs) AS reader_rating,
        avg(abs(own - theirs)) AS mean_gap,
        CASE WHEN count(*) >= 5 AND least(max(own) - min(own), max(theirs) - min(theirs)) >= 1e-9
            THEN corr(own, theirs) END AS correlation
    FROM (SELECT category, isbn13, avg(rating) AS own FROM volume_hits GROUP BY ALL)
    JOIN (SELECT isbn13, avg(rating) AS theirs FROM reader_ratings WHERE rating > 0 GROUP BY ALL)
        USING (isbn13)
    WHERE category IS NOT NULL AND own IS NOT NULL
    GROUP BY ALL
)
SELECT category, books,
    if(abs(volume_rating) <= 1e-9, 0, volume_rating) AS volume_rating,
    if(abs(reader_rating) <= 1e-9, 0, reader_rating) AS reader_rating,
    if(abs(mean_gap) <= 1e-9, 0, mean_gap) AS mean_gap,
    if(abs(correlation) <= 1e-9, 0, correlation) AS correlation
FROM measured
