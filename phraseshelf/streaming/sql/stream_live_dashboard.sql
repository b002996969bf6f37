WITH kept AS (
    SELECT DISTINCT entry_id, run_id, phrase, category, rating, logged_at
    FROM search_history
    WHERE category IS NOT NULL AND rating IS NOT NULL
), this_week AS (
    SELECT * FROM kept WHERE logged_at::DATE > (SELECT max(logged_at)::DATE - 7 FROM kept)
), leaders AS (
    SELECT row_number() OVER (ORDER BY runs DESC, phrase)::INT AS place, *
    FROM (SELECT phrase, count(DISTINCT run_id) AS runs FROM this_week GROUP BY ALL)
    QUALIFY place <= 10
)
SELECT place, phrase, runs, category, avg(rating) AS mean_rating,
    last(rating ORDER BY logged_at, entry_id) AS latest_rating, max(logged_at) AS last_logged_at
FROM leaders JOIN this_week USING (phrase)
GROUP BY ALL
