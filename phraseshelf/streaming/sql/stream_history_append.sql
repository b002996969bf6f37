-- uses: history_entries
SELECT entry_id, strftime(logged_at, 'history_%Y%m%d') AS index_name, run_id, phrase, category,
    rating, logged_at, arrived_at > logged_at + INTERVAL 1 HOUR AS late
FROM history_entries
