WITH demand AS (
    SELECT if(regexp_matches(phrase, '^[A-Za-z]{2}'), lower(phrase[1:2]), 'other') AS shard,
        count(*) AS asked, count(*) FILTER (phrase IN (SELECT phrase FROM bigrams)) AS known
    FROM (SELECT DISTINCT run_id, phrase FROM search_history)
    GROUP BY shard
)
SELECT shard, coalesce(asked, 0) AS requests, coalesce(known, 0) AS answerable,
    coalesce(size, 0) AS stored_rows,
    sum(answerable) OVER (ORDER BY answerable DESC, shard) / sum(asked) OVER () AS covered_share
FROM demand FULL JOIN (SELECT shard, count(*) AS size FROM bigrams GROUP BY ALL) USING (shard)
