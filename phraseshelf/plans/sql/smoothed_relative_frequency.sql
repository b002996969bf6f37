-- uses: filled_series, year_totals
SELECT phrase, pub_year, match_count, 1e6 * match_count / year_total AS per_million,
    avg(per_million) OVER (
        PARTITION BY phrase ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed
FROM filled_series JOIN year_totals USING (pub_year)
