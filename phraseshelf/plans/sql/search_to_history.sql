-- uses: search_categories
SELECT search_id, category, phrase, rating,
    strftime(searched_at, '%Y-%m-%d %H:%M') AS logged_minute,
    strftime(searched_at, 'history_%Y%m%d') AS index_name
FROM search_categories
