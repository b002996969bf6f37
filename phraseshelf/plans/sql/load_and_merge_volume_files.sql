-- uses: sound_volume_lines
SELECT f[5] AS title, f[1] AS isbn13, f[2] AS category,
    avg(if(r.rating > 0, (f[4]::DOUBLE + r.rating) / 2, f[4]::DOUBLE)) AS rating,
    f[3]::DATE AS pub_date, f[6]::INT AS pub_year, f[7]::INT AS decade
FROM sound_volume_lines LEFT JOIN reader_ratings r ON r.isbn13 = f[1]
WHERE rated
GROUP BY ALL
