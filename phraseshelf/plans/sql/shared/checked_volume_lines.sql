SELECT *, CASE
    WHEN len(f) <> 7 THEN 'fields'
    WHEN list_contains(f, '') THEN 'empty'
    WHEN length(f[1]) > if(rated, 50, 25) OR length(f[2]) > if(rated, 255, 50)
        OR length(if(rated, f[5], f[4])) > 255 THEN 'length'
    WHEN NOT coalesce(try_cast(f[3] AS DATE)::VARCHAR = f[3] AND f[3] LIKE '____-__-__', false)
        THEN 'date'
    WHEN NOT rated AND NOT coalesce(
        try_cast(f[7] AS TIMESTAMP)::VARCHAR = f[7] AND f[7] LIKE '____-__-__ __:__:__', false)
        THEN 'date'
    WHEN NOT regexp_full_match(f[6], '[0-9]{1,4}')
        OR NOT regexp_full_match(if(rated, f[7], f[5]), '[0-9]{1,4}')
        OR rated AND NOT regexp_full_match(f[4], '[0-9]+(\.[0-9]+)?') THEN 'number'
    END AS reason
FROM (
    SELECT file_name, line_no, file_name LIKE '%.rated.tsv' AS rated,
        [if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x) FOR x IN string_split(line, chr(9))] AS f
    FROM volume_lines
    WHERE file_name LIKE '%.rated.tsv' OR file_name LIKE '%.dated.tsv'
)
