-- uses: dated_page_volumes
SELECT search_id, v.title, isbn13, category, date_text, pub_year, decade,
    avg(if(r.rating > 0, (v.rating + r.rating) / 2, v.rating)) AS rating
FROM dated_page_volumes v LEFT JOIN reader_ratings r USING (isbn13)
WHERE v.rating IS NOT NULL
GROUP BY ALL
