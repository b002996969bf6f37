-- uses: dated_page_volumes
SELECT search_id, isbn13, category, date_text, rating, title, pub_year, decade
FROM dated_page_volumes
WHERE rating IS NOT NULL
