-- uses: yearly_counts
SELECT phrase, pub_year, first_year, last_year, coalesce(match_count, 0) AS match_count
FROM (
    SELECT *, unnest(range(first_year, last_year + 1))::INT AS pub_year
    FROM (
        SELECT phrase, min(pub_year) AS first_year, max(max(pub_year)) OVER () AS last_year
        FROM yearly_counts
        GROUP BY phrase
    )
) LEFT JOIN yearly_counts USING (phrase, pub_year)
