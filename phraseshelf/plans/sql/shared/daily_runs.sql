SELECT logged_at::DATE AS log_day, phrase, count(DISTINCT run_id) AS runs,
    max(logged_at) AS last_logged_at
FROM search_history
GROUP BY ALL
