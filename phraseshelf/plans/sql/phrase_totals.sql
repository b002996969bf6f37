-- uses: yearly_counts
SELECT *, rank() OVER (ORDER BY match_count DESC) AS frequency_rank
FROM (
    SELECT phrase, sum(match_count)::BIGINT AS match_count,
        sum(volume_count)::BIGINT AS volume_count, count(*) AS year_count,
        min(pub_year) AS first_year, max(pub_year) AS last_year,
        first(pub_year ORDER BY y.match_count DESC, pub_year) AS peak_year,
        max(y.match_count) AS peak_count
    FROM yearly_counts y
    GROUP BY phrase
)
