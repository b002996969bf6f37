-- uses: yearly_counts
SELECT y.phrase, y.pub_year, y.match_count, y.volume_count,
    CASE WHEN y.pub_year > min(y.pub_year) OVER (PARTITION BY y.phrase)
        THEN y.match_count - coalesce(p.match_count, 0) END AS match_change
FROM yearly_counts y
LEFT JOIN yearly_counts p ON p.phrase = y.phrase AND p.pub_year = y.pub_year - 1
