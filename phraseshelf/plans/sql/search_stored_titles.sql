-- Unicode's full mapping gives a dotted capital I a combining dot, which `lower` here does not.
WITH titles AS (
    SELECT title,
        regexp_extract_all(lower(replace(title, 'İ', 'i' || chr(775))), '[\pL\p{Nd}]+') AS words
    FROM (SELECT DISTINCT title FROM volume_hits WHERE title IS NOT NULL)
), terms AS (
    SELECT DISTINCT phrase, unnest(
        regexp_extract_all(lower(replace(phrase, 'İ', 'i' || chr(775))), '[\pL\p{Nd}]+')) AS word
    FROM searches
), postings AS (
    SELECT title, w, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT title, len(words) AS w, unnest(words) AS word FROM titles)
    GROUP BY title, w, word
), scores AS (
    SELECT phrase, title, sum(
        ln(1 + ((SELECT count(*) FROM titles) - holders + 0.5) / (holders + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * w / (SELECT avg(len(words)) FROM titles)))) AS score
    FROM terms JOIN postings USING (word)
    GROUP BY phrase, title
)
SELECT phrase,
    row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, title)::INT AS place,
    title, score
FROM scores
QUALIFY place <= 10
