-- uses: page_items
WITH RECURSIVE lists AS (
    SELECT item ->> '$.volumeInfo.industryIdentifiers[*].identifier' AS ids FROM page_items
    UNION
    SELECT [isbn10, isbn13] FROM reader_ratings
),
links AS (
    SELECT DISTINCT a, b
    FROM (SELECT a, unnest(ids) AS b FROM (SELECT unnest(ids) AS a, ids FROM lists))
    WHERE a <> '' AND b <> ''
),
reachable AS (
    SELECT a AS identifier, b AS other FROM links
    UNION
    SELECT identifier, b FROM reachable JOIN links ON other = a
)
SELECT identifier, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
