-- uses: delivered_lines
SELECT phrase, pub_year, match_count, volume_count,
    if(regexp_matches(phrase, '^[A-Za-z]{2}'), lower(phrase[1:2]), 'other') AS shard
FROM delivered_lines
WHERE line <> ''
