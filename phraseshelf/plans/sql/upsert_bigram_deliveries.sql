-- uses: yearly_counts, delivered_counts
SELECT phrase, count(*) AS year_count,
    sum(coalesce(d.match_count, s.match_count))::BIGINT AS match_count,
    sum(coalesce(d.volume_count, s.volume_count))::BIGINT AS volume_count,
    count(d.match_count) FILTER (s.match_count IS NOT NULL) AS updated_years,
    count(d.match_count) FILTER (s.match_count IS NULL) AS inserted_years
FROM yearly_counts s FULL JOIN delivered_counts d USING (phrase, pub_year)
GROUP BY ALL
