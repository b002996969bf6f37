SELECT coalesce(title, '') AS title, coalesce(isbn, '') AS isbn, coalesce(isbn13, '') AS isbn13,
    coalesce(average_rating, '') AS average_rating
FROM rating_records
WHERE fetch_error IS NULL AND language_code = 'eng'
