-- uses: history_entries
SELECT phrase, category, logged_at::DATE AS log_day, count(*) AS entries, avg(rating) AS rating
FROM history_entries
WHERE category IS NOT NULL
GROUP BY ALL
