-- uses: page_volumes
SELECT *,
    try_cast(regexp_extract(published_date, '[0-9]{4}') AS INT) AS pub_year,
    pub_year // 10 * 10 AS decade,
    published_date || CASE
        WHEN regexp_matches(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN ''
        WHEN regexp_matches(published_date, '[0-9]{4}-[0-9]{2}') THEN '-15'
        ELSE '-07-01' END AS date_text
FROM page_volumes
WHERE title IS NOT NULL AND isbn13 IS NOT NULL AND category IS NOT NULL AND pub_year IS NOT NULL
