-- uses: delivered_counts
WITH counts AS (SELECT * FROM delivered_counts WHERE pub_year <= 2012),
spans AS (
    SELECT phrase, min(pub_year) AS first_year, max(max(pub_year)) OVER () AS last_year
    FROM counts
    GROUP BY phrase
), years AS (
    SELECT phrase, last_year, unnest(generate_series(first_year, last_year + 10))::INT AS pub_year
    FROM spans
)
SELECT phrase, pub_year, if(pub_year <= last_year, coalesce(match_count, 0), NULL)::BIGINT AS observed
FROM years LEFT JOIN counts USING (phrase, pub_year)
