SELECT * FROM bigrams
WHERE phrase IS NOT NULL AND pub_year IS NOT NULL AND match_count > 0 AND volume_count IS NOT NULL
