-- uses: filled_series
SELECT phrase, pub_year, if(abs(fitted) <= 1e-9, 0, fitted) AS slope,
    if(level + fitted * (pub_year - centre) < 1e-6, 0, level + fitted * (pub_year - centre))
        AS forecast
FROM (
    SELECT phrase, coalesce(regr_slope(match_count, pub_year) FILTER (first_year < last_year), 0)
            AS fitted,
        avg(match_count) AS level, avg(pub_year) AS centre,
        unnest(range(last_year + 1, last_year + 11))::INT AS pub_year
    FROM filled_series
    GROUP BY phrase, last_year
)
