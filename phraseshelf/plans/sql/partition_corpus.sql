SELECT shard, count(*) AS stored_rows FROM bigrams GROUP BY shard
