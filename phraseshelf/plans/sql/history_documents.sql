-- uses: history_entries
WITH labelled AS (
    SELECT entry_id,
        strftime(logged_at, 'history_%Y%m%d') AS index_name,
        strftime(logged_at, '%Y%m%d%H%M%S%g') AS time_id,
        strftime(logged_at, '%Y-%m-%d %H:%M') AS logged_minute,
        count(*) OVER (PARTITION BY time_id) > 1 AS time_id_shared,
        time_id || '-' || entry_id AS doc_id,
        json_object('query', phrase, 'category', category, 'rating', rating,
            'timestamp', logged_minute)::VARCHAR AS unescaped
    FROM history_entries
)
SELECT * EXCLUDE (unescaped), array_to_string([
    CASE WHEN ord(c) < 128 THEN c
        WHEN ord(c) < 65536 THEN printf('\u%04X', ord(c))
        ELSE printf('\u%04X\u%04X', 55232 + ord(c) // 1024, 56320 + ord(c) % 1024) END
    FOR c IN regexp_extract_all(unescaped, '(?s).')
], '') AS document
FROM labelled
