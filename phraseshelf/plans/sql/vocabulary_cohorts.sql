-- uses: yearly_counts
WITH debuts AS (SELECT phrase, min(decade) AS debut FROM yearly_counts GROUP BY phrase),
cohorts AS (SELECT debut, count(*) AS born FROM debuts GROUP BY debut),
totals AS (SELECT decade, sum(match_count) AS total FROM yearly_counts GROUP BY decade)
SELECT debut, decade, count(DISTINCT phrase) AS phrases, sum(match_count)::BIGINT AS match_count,
    count(DISTINCT phrase) / born AS survival, sum(match_count) / total AS share
FROM yearly_counts JOIN debuts USING (phrase) JOIN cohorts USING (debut) JOIN totals USING (decade)
GROUP BY debut, decade, born, total
