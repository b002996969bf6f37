SELECT fetched_at, record_id, title, isbn AS isbn10, isbn13, average_rating::DOUBLE AS rating
FROM rating_records
WHERE fetch_error IS NULL AND language_code = 'eng' AND isbn13 <> ''
    AND regexp_full_match(average_rating, '[0-9]+(\.[0-9]+)?')
