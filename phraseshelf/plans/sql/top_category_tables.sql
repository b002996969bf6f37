-- uses: sound_volume_lines
SELECT *
FROM (
    SELECT file_name, f[2] AS category, f[1] AS isbn, f[3]::DATE AS pub_date, f[4] AS title,
        f[5]::INT AS pub_year, f[6]::INT AS decade, f[7]::TIMESTAMP AS pub_datetime,
        count(*) OVER (PARTITION BY file_name, f[2]) AS total
    FROM sound_volume_lines
    WHERE NOT rated
)
QUALIFY dense_rank() OVER (PARTITION BY file_name ORDER BY total DESC, category) <= 10
