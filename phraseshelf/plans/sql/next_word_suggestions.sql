-- uses: yearly_counts
SELECT first_word,
    row_number() OVER (PARTITION BY first_word ORDER BY match_count DESC, second_word)::INT
        AS place,
    second_word, match_count,
    match_count / sum(match_count) OVER (PARTITION BY first_word) AS probability,
    probability * sum(match_count) OVER () / sum(match_count) OVER (PARTITION BY second_word)
        AS lift
FROM (
    SELECT split_part(phrase, ' ', 1) AS first_word, split_part(phrase, ' ', 2) AS second_word,
        sum(match_count)::BIGINT AS match_count
    FROM yearly_counts
    WHERE regexp_full_match(phrase, '[^ ]+ [^ ]+')
    GROUP BY ALL
)
QUALIFY place <= 5
