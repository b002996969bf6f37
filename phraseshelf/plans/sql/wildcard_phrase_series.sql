-- uses: yearly_counts
WITH fitting AS (
    SELECT *, match_count / sum(match_count) OVER (PARTITION BY pub_year) AS share,
        sum(match_count) OVER (PARTITION BY phrase) AS total
    FROM yearly_counts
    WHERE starts_with(phrase, 'thalen ')
)
SELECT (dense_rank() OVER (ORDER BY total DESC, phrase))::INT AS place,
    phrase, pub_year, match_count, share
FROM fitting
QUALIFY place <= 10
