-- uses: filled_series
WITH usages AS (
    SELECT unnest(list_distinct(string_split(phrase, ' '))) AS word, phrase,
        sum(if(last_year - pub_year BETWEEN 50 AND 99, match_count, 0)) AS old,
        sum(if(last_year - pub_year < 50, match_count, 0)) AS new
    FROM filled_series
    WHERE regexp_full_match(phrase, '[^ ]+ [^ ]+')
    GROUP BY phrase
)
SELECT word, count(*) AS phrases, sum(old)::BIGINT AS earlier, sum(new)::BIGINT AS recent,
    first(phrase ORDER BY old DESC, phrase) AS earlier_phrase,
    first(phrase ORDER BY new DESC, phrase) AS recent_phrase,
    1 - sum(old * new) / sqrt(sum(old * old)) / sqrt(sum(new * new)) AS drift
FROM usages
WHERE old + new > 0
GROUP BY word
HAVING earlier >= 100 AND recent >= 100
