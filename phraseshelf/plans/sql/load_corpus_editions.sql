WITH lines AS (
    SELECT *, string_split(line, chr(9)) AS f,
        [if(regexp_full_match(x, '[0-9]+'), try_cast(x AS INT), NULL) FOR x IN f] AS n,
        regexp_extract(file_name, '^corpus-(.*)-[a-z]+\.gz$', 1) AS edition
    FROM bigram_lines
    WHERE regexp_full_match(file_name, 'corpus-[a-z-]+-1gram-[0-9]{8}-[a-z]+\.gz')
        OR regexp_full_match(file_name, 'corpus-[a-z-]+-[2-5]gram-[0-9]{8}-[a-z]{2,}\.gz')
), counts AS (
    SELECT edition, f[1] AS phrase, n[2] AS pub_year,
        n[3]::BIGINT AS match_count, n[4]::BIGINT AS volume_count
    FROM lines
    WHERE f[1] <> '' AND n[2] IS NOT NULL AND n[3] IS NOT NULL AND n[4] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY edition, f[1], n[2] ORDER BY delivery_id DESC, file_name DESC, line_no DESC) = 1
)
SELECT *,
    1e6 * match_count / nullif(sum(match_count) OVER (PARTITION BY edition, pub_year), 0)
        AS per_million
FROM counts
