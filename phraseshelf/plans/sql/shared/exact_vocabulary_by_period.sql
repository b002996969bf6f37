-- uses: usable_bigrams
SELECT grain, pub_year // span * span AS start_year,
    sum(match_count)::BIGINT AS match_count, count(DISTINCT phrase) AS approx_phrases
FROM (
    SELECT *, unnest(['year', 'decade', 'century']) AS grain, unnest([1, 10, 100]) AS span
    FROM usable_bigrams
)
GROUP BY ALL
