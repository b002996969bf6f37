SELECT title, first(category ORDER BY category IS NULL, n DESC, category) AS category,
    CASE WHEN count(category) = 0 THEN 'unlabeled'
        WHEN length(title) % 5 = 0 THEN 'test' ELSE 'train' END AS data_set
FROM (SELECT title, category, count(*) AS n FROM volume_hits GROUP BY ALL)
WHERE title IS NOT NULL
GROUP BY title
