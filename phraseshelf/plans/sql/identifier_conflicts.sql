SELECT isbn13, count(*) AS hits, count(DISTINCT title) AS titles,
    count(DISTINCT category) AS categories,
    count(DISTINCT nullif(regexp_extract(published_date, '[0-9]{4}'), '')) AS years
FROM volume_hits
WHERE isbn13 <> ''
GROUP BY isbn13
HAVING greatest(titles, categories, years) > 1
