SELECT delivery_id, file_name, line_no, line, f[1] AS phrase,
    n[2] AS pub_year, n[3] AS match_count, n[4] AS volume_count
FROM (
    SELECT *, string_split(line, chr(9)) AS f,
        [if(regexp_full_match(x, '[0-9]+'), try_cast(x AS INT), NULL) FOR x IN f] AS n
    FROM bigram_lines
    WHERE contains(file_name, 'eng-all-2gram-20120701')
        AND regexp_matches(file_name, '(?s)[a-z]{2}.gz')
)
