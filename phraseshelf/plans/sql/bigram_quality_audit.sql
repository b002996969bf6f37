WITH repeated AS (
    SELECT shard, count(DISTINCT [match_count, volume_count]) > 1 AS conflicting
    FROM bigrams
    WHERE phrase IS NOT NULL AND pub_year IS NOT NULL
    GROUP BY shard, phrase, pub_year
    HAVING count(*) > 1
)
SELECT shard, count(*) AS row_count,
    count(*) FILTER (
        phrase IS NULL OR pub_year IS NULL OR match_count IS NULL OR volume_count IS NULL
    ) AS null_rows,
    count(*) FILTER (match_count <= 0 OR volume_count <= 0) AS nonpositive_rows,
    count(*) FILTER (volume_count > match_count) AS inverted_rows,
    (SELECT count(*) FROM repeated r WHERE r.shard = b.shard) AS repeated_keys,
    (SELECT count(*) FROM repeated r WHERE r.shard = b.shard AND conflicting) AS conflicting_keys
FROM bigrams b
GROUP BY shard
