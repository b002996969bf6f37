-- uses: dated_page_volumes
WITH items AS (
    SELECT *, 'dated' AS layout, 25 AS isbn_limit, 50 AS category_limit FROM dated_page_volumes
    UNION ALL
    SELECT *, 'rated', 50, 255 FROM dated_page_volumes WHERE rating IS NOT NULL
), judged AS (
    SELECT *,
        if(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND pub_year > 0,
            try_cast(date_text AS DATE), NULL) AS pub_date,
        pub_date IS NOT NULL
            AND length(isbn13) BETWEEN 1 AND isbn_limit
            AND length(category) BETWEEN 1 AND category_limit
            AND length(title) BETWEEN 1 AND 255
            AND NOT regexp_matches(isbn13 || category || title, '[\t\r\n]')
            AND (layout = 'dated' OR rating >= 0) AS sound
    FROM items
)
SELECT search_id, layout,
    count(*) FILTER (NOT sound) AS set_aside,
    count(*) FILTER (sound) AS loaded,
    coalesce(sum(length(title)) FILTER (sound), 0)::BIGINT AS title_chars,
    min(pub_date) FILTER (sound) AS first_date
FROM judged
GROUP BY ALL
