-- uses: yearly_counts
SELECT lower(phrase) AS folded_phrase, pub_year, sum(match_count)::BIGINT AS match_count,
    count(*) AS spellings, first(phrase ORDER BY y.match_count DESC, phrase) AS top_spelling
FROM yearly_counts y
WHERE NOT regexp_matches(phrase, '_[A-Z]+( |$)')
GROUP BY ALL
