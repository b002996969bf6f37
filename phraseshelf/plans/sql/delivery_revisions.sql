-- uses: yearly_counts, delivered_lines
WITH delivered AS (
    SELECT *, max(delivery_id) OVER (PARTITION BY phrase, pub_year) AS last_delivery_id
    FROM delivered_lines
    WHERE phrase <> '' AND pub_year IS NOT NULL
        AND match_count IS NOT NULL AND volume_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, phrase, pub_year ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT delivery_id, pub_year,
    count(*) FILTER (s.match_count IS NULL) AS added,
    count(*) FILTER (d.match_count = s.match_count) AS confirmed,
    count(*) FILTER (d.match_count > s.match_count) AS raised,
    count(*) FILTER (d.match_count < s.match_count) AS lowered,
    count(*) FILTER (delivery_id < last_delivery_id) AS overruled,
    sum(abs(d.match_count - s.match_count)) / sum(s.match_count) AS revised_share
FROM delivered d LEFT JOIN yearly_counts s USING (phrase, pub_year)
GROUP BY ALL
