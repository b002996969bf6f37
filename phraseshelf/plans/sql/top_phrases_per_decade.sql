-- uses: yearly_counts
SELECT decade,
    row_number() OVER (PARTITION BY decade ORDER BY match_count DESC, phrase)::INT AS place,
    phrase, match_count, match_count / sum(match_count) OVER (PARTITION BY decade) AS share
FROM (
    SELECT decade, phrase, sum(match_count)::BIGINT AS match_count FROM yearly_counts GROUP BY ALL
)
QUALIFY place <= 20
