-- uses: yearly_counts
WITH known AS (
    SELECT phrase AS word, sum(match_count)::BIGINT AS total FROM yearly_counts GROUP BY ALL
),
lacking AS (
    SELECT phrase, count(DISTINCT run_id) AS runs
    FROM search_history ANTI JOIN known ON phrase = word
    GROUP BY ALL
),
cuts AS (
    SELECT whole, i, left(whole, i - 1) || substr(whole, i + 1) AS rest
    FROM (
        SELECT whole, unnest(range(1, length(whole) + 1)) AS i
        FROM (SELECT word AS whole FROM known UNION SELECT phrase FROM lacking)
    )
),
edits AS (
    SELECT whole AS phrase, rest AS word FROM cuts
    UNION SELECT rest, whole FROM cuts
    UNION SELECT a.whole, b.whole FROM cuts a JOIN cuts b USING (i, rest)
)
SELECT phrase, runs, word AS suggestion, total AS suggestion_count
FROM lacking LEFT JOIN (SELECT * FROM edits JOIN known USING (word)) USING (phrase)
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY total DESC, word) = 1
