-- uses: dated_page_volumes
SELECT search_id, isbn13 AS isbn, category, date_text, title, pub_year, decade,
    date_text || ' 12:00:00' AS datetime_text
FROM dated_page_volumes
