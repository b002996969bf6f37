-- uses: related_pairs
WITH RECURSIVE links AS (
    SELECT phrase_a, phrase_b FROM related_pairs UNION SELECT phrase_b, phrase_a FROM related_pairs
),
reachable AS (
    SELECT phrase, phrase AS other FROM volume_hits
    UNION
    SELECT phrase, phrase_b FROM reachable JOIN links ON other = phrase_a
),
members AS (SELECT phrase, min(other) AS topic FROM reachable GROUP BY ALL)
SELECT *
FROM members JOIN (
    SELECT topic, count(DISTINCT phrase) AS topic_phrases, count(DISTINCT isbn13) AS topic_books
    FROM members LEFT JOIN found_books USING (phrase)
    GROUP BY ALL
) USING (topic)
