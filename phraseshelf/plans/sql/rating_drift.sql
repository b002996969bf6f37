-- uses: history_entries
SELECT phrase, category, count(*) AS entries,
    first(rating ORDER BY logged_at, entry_id) AS first_rating,
    last(rating ORDER BY logged_at, entry_id) AS last_rating,
    max(logged_at) AS last_logged_at, max(abs(rating - previous)) AS largest_step
FROM (
    SELECT *, lag(rating) OVER (
        PARTITION BY phrase, category ORDER BY logged_at, entry_id) AS previous
    FROM history_entries
    WHERE category IS NOT NULL AND rating IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 2
