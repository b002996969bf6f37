SELECT category, hits, first_value(category) OVER (
    PARTITION BY lower(trim(category, ' ')) ORDER BY hits DESC, category) AS usual_spelling
FROM (SELECT category, count(*) AS hits FROM volume_hits WHERE category IS NOT NULL GROUP BY ALL)
