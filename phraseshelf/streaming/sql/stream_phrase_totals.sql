-- uses: delivered_counts
SELECT phrase, count(*) AS year_count, max(pub_year) AS last_year,
    sum(match_count)::BIGINT AS match_count, sum(volume_count)::BIGINT AS volume_count
FROM delivered_counts
GROUP BY ALL
