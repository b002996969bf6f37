SELECT phrase, count(*) AS hits, count(DISTINCT isbn13) AS approx_books
FROM volume_hits
WHERE isbn13 IS NOT NULL
GROUP BY ALL
