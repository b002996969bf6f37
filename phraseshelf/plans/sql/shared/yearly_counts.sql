-- uses: usable_bigrams
SELECT phrase, pub_year, (floor(pub_year / 10) * 10)::INT AS decade,
    sum(match_count)::BIGINT AS match_count, sum(volume_count)::BIGINT AS volume_count
FROM usable_bigrams
GROUP BY ALL
