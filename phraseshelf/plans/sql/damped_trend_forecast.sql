-- uses: filled_series
WITH RECURSIVE smoothed AS (
    SELECT phrase, pub_year, last_year, alpha, beta,
        ln(1 + match_count) AS level, 0::DOUBLE AS trend, 0::DOUBLE AS squares
    FROM filled_series,
        (SELECT unnest([0.2, 0.5, 0.8])::DOUBLE AS alpha),
        (SELECT unnest([0.0, 0.1, 0.3])::DOUBLE AS beta)
    WHERE pub_year = first_year
    UNION ALL
    SELECT phrase, pub_year + 1, last_year, alpha, beta, level + 0.9 * trend + alpha * miss,
        0.9 * trend + alpha * beta * miss, squares + miss * miss
    FROM (
        SELECT s.*, ln(1 + match_count) - (level + 0.9 * trend) AS miss
        FROM smoothed s JOIN filled_series f ON f.phrase = s.phrase AND f.pub_year = s.pub_year + 1
    )
),
tied AS (
    SELECT * FROM smoothed WHERE pub_year = last_year
    QUALIFY squares <= min(squares) OVER (PARTITION BY phrase) + 1e-9
),
chosen AS (
    SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY alpha, beta) = 1
)
SELECT phrase, (last_year + h)::INT AS pub_year, alpha, beta, if(raw < 1e-6, 0, raw) AS forecast
FROM (SELECT *, exp(level + trend * 9 * (1 - 0.9 ** h)) - 1 AS raw FROM chosen, range(1, 11) t(h))
