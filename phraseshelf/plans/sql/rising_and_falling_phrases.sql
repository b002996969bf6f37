-- uses: filled_series
WITH spans AS (
    SELECT phrase,
        sum(if(last_year - pub_year BETWEEN 10 AND 19, match_count, 0))::BIGINT AS earlier,
        sum(if(last_year - pub_year < 10, match_count, 0))::BIGINT AS recent,
        (recent + 1) / (earlier + 1) AS growth
    FROM filled_series
    GROUP BY phrase
    HAVING recent + earlier >= 100
)
SELECT 'rising' AS direction, row_number() OVER (ORDER BY growth DESC, phrase)::INT AS place, *
FROM spans WHERE growth > 1 QUALIFY place <= 50
UNION ALL
SELECT 'falling', row_number() OVER (ORDER BY growth, phrase)::INT AS place, *
FROM spans WHERE growth < 1 QUALIFY place <= 50
