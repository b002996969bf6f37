SELECT *,
    try_cast(regexp_extract(published_date, '[0-9]{4}') AS INT) AS pub_year,
    pub_year // 10 * 10 AS decade
FROM volume_hits
WHERE title IS NOT NULL AND isbn13 IS NOT NULL AND category IS NOT NULL
