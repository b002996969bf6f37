-- uses: yearly_counts
SELECT pub_year, sum(match_count) AS year_total FROM yearly_counts GROUP BY ALL
