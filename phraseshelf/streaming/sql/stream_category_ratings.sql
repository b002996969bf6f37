-- uses: history_entries
SELECT logged_at::DATE - back::INT AS start_day, category, count(*) AS entries,
    avg(e.rating) AS rating, min(e.rating) AS lowest, max(e.rating) AS highest
FROM history_entries e, range(7) t(back)
WHERE category IS NOT NULL AND e.rating IS NOT NULL
GROUP BY ALL
