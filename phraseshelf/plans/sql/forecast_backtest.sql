-- uses: filled_series
WITH fitted AS (
    SELECT phrase, arg_max(match_count, pub_year) AS last_count,
        avg(match_count) FILTER (pub_year >= last_year - 19) AS mean_count,
        regr_slope(match_count, pub_year) AS slope,
        avg(match_count) AS level, avg(pub_year) AS centre
    FROM filled_series
    WHERE first_year <= last_year - 19 AND pub_year <= last_year - 10
    GROUP BY ALL
),
tested AS (
    SELECT phrase, [if(e < 1e-6, 0, e) FOR e IN [
        avg(abs(match_count - last_count)),
        avg(abs(match_count - mean_count)),
        avg(abs(match_count - greatest(0, level + slope * (pub_year - centre))))
    ]] AS errors
    FROM filled_series JOIN fitted USING (phrase)
    WHERE pub_year > last_year - 10
    GROUP BY phrase
)
SELECT phrase, errors[1] AS last_error, errors[2] AS mean_error, errors[3] AS line_error,
    CASE WHEN errors[1] - list_min(errors) <= 1e-6 THEN 'last'
        WHEN errors[2] - list_min(errors) <= 1e-6 THEN 'mean' ELSE 'line' END AS best
FROM tested
