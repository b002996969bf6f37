WITH grammar AS (SELECT '("(?:[^"\\]|\\.|"")*"|[^,"]*)' AS field),
records AS (
    SELECT [
        if(x LIKE '"%', regexp_replace(x[2:-2], '(?s)\\(.)|"(")', '\1\2', 'g'), x)
        FOR x IN regexp_extract_all(line || ',', '(?s)' || field || ',', 1)
    ] AS f
    FROM rating_lines, grammar
    WHERE file_name LIKE 'reviews%.csv'
        AND regexp_full_match(line, '(?s)' || concat_ws(',', field, field, field, field))
)
SELECT f[1] AS title, f[2] AS isbn10, f[3] AS isbn13,
    if(regexp_full_match(f[4], '[0-9]+(\.[0-9]+)?'), f[4]::DOUBLE, NULL) AS rating
FROM records
