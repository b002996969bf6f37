-- uses: phrase_popularity
SELECT * FROM phrase_popularity
