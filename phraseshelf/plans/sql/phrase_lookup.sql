SELECT phrase, pub_year, match_count, volume_count FROM bigrams WHERE phrase = 'thalen voric'
