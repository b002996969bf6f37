-- uses: page_volumes
SELECT search_id, count(*) AS item_count,
    count(*) - count(title) AS no_title,
    count(*) - count(isbn13) AS no_identifier,
    count(*) - count(category) AS no_category,
    count(*) - count(rating) AS no_rating,
    count(*) FILTER (NOT has_year) AS no_year,
    count(rating) FILTER (described) AS rated,
    count(*) FILTER (described AND has_year) AS dated,
    count(rating) FILTER (described AND has_year) AS rated_dated
FROM (
    SELECT *, regexp_matches(coalesce(published_date, ''), '[0-9]{4}') AS has_year,
        title IS NOT NULL AND isbn13 IS NOT NULL AND category IS NOT NULL AS described
    FROM page_volumes
)
GROUP BY ALL
