SELECT book_id, record_id, fetched_at, lag(fetched_at) OVER calls AS previous_fetched_at,
    lag(rating) OVER calls AS old_rating, rating AS new_rating,
    lag(language_code) OVER calls AS old_language, language_code AS new_language
FROM (
    SELECT DISTINCT book_id, record_id, fetched_at, language_code,
        if(regexp_full_match(average_rating, '[0-9]+(\.[0-9]+)?'),
            try_cast(average_rating AS DOUBLE), NULL) AS rating
    FROM rating_records
    WHERE fetch_error IS NULL
)
WINDOW calls AS (PARTITION BY book_id ORDER BY fetched_at, record_id)
QUALIFY previous_fetched_at IS NOT NULL
    AND (old_rating IS DISTINCT FROM new_rating OR old_language IS DISTINCT FROM new_language)
