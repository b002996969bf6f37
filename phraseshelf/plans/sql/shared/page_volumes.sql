-- uses: page_items
SELECT page_id, item_no, search_id,
    item ->> '$.volumeInfo.title' AS title,
    item ->> '$.volumeInfo.industryIdentifiers[0].identifier' AS isbn13,
    item ->> '$.volumeInfo.categories[0]' AS category,
    (item ->> '$.volumeInfo.averageRating')::DOUBLE AS rating,
    item ->> '$.volumeInfo.publishedDate' AS published_date
FROM page_items
