SELECT
    CASE WHEN id IS NULL THEN 'missing'
        WHEN regexp_full_match(id, '[0-9]{13}') THEN 'isbn13'
        WHEN regexp_full_match(id, '[0-9]{9}[0-9X]') THEN 'isbn10'
        ELSE 'other' END AS scheme,
    count(*) AS hits,
    count(DISTINCT id) AS identifiers,
    count(DISTINCT id) FILTER (id IN (SELECT isbn13 FROM reader_ratings)) AS matched,
    count(DISTINCT id) FILTER (id IN (SELECT isbn13 FROM reader_ratings WHERE rating > 0)) AS rated,
    count(DISTINCT id) FILTER (id IN (SELECT isbn10 FROM reader_ratings)) AS matched_by_isbn10
FROM (SELECT nullif(isbn13, '') AS id FROM volume_hits)
GROUP BY scheme
