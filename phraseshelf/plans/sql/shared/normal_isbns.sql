SELECT id, CASE
    WHEN regexp_full_match(bare, '[0-9]{13}') THEN bare
    WHEN regexp_full_match(bare, '[0-9]{9}[0-9Xx]') THEN stem || (10 - list_sum(
        [try_cast(stem[i] AS INT) * if(i % 2 = 0, 3, 1) FOR i IN range(1, 13)]) % 10) % 10
    END AS normal_isbn
FROM (
    SELECT id, regexp_replace(id, '[- ]', '', 'g') AS bare, '978' || bare[1:9] AS stem
    FROM (
        SELECT isbn13 AS id FROM volume_hits
        UNION SELECT isbn13 FROM reader_ratings
        UNION SELECT isbn10 FROM reader_ratings
    )
)
