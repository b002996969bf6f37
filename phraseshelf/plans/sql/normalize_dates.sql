SELECT phrase, isbn13, published_date,
    regexp_extract(published_date, '[0-9]{4}')::INT AS pub_year,
    pub_year // 10 * 10 AS decade,
    published_date || CASE
        WHEN regexp_matches(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN ''
        WHEN regexp_matches(published_date, '[0-9]{4}-[0-9]{2}') THEN '-15'
        ELSE '-07-01' END AS date_text,
    CASE WHEN date_text LIKE '____-__-__' AND try_cast(date_text AS DATE)::VARCHAR = date_text
        THEN try_cast(date_text AS DATE) END AS pub_date,
    pub_date + INTERVAL 12 HOUR AS pub_datetime
FROM volume_hits
WHERE regexp_matches(published_date, '[0-9]{4}')
