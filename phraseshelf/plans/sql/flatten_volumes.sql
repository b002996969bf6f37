-- uses: page_volumes
SELECT * FROM page_volumes
