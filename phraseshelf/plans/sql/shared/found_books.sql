SELECT DISTINCT phrase, isbn13, count(DISTINCT isbn13) OVER (PARTITION BY phrase) AS books
FROM volume_hits
WHERE isbn13 <> ''
