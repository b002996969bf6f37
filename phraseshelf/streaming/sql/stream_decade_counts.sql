-- uses: dated_page_volumes
SELECT decade, category, count(*) AS hits, count(DISTINCT isbn13) AS books
FROM dated_page_volumes
GROUP BY ALL
