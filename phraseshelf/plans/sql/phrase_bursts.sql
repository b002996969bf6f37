-- uses: filled_series
SELECT phrase, pub_year, match_count, sum(match_count) OVER before / 10 AS baseline
FROM filled_series
WINDOW before AS (PARTITION BY phrase ORDER BY pub_year ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY pub_year >= first_year + 10 AND match_count >= 50 AND match_count >= 4 * baseline
