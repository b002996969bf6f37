SELECT book_id, title, isbn13,
    if(regexp_full_match(average_rating, '[0-9]+(\.[0-9]+)?'), average_rating::DOUBLE, NULL)
        AS rating,
    fetched_at
FROM rating_records
WHERE fetch_error IS NULL
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC, record_id DESC) = 1
    AND language_code = 'eng'
