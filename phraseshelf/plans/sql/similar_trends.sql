-- uses: year_totals
WITH curves AS (
    SELECT phrase, pub_year, coalesce(match_count, 0) / year_total AS part
    FROM (SELECT * FROM (SELECT DISTINCT phrase FROM yearly_counts), year_totals)
    LEFT JOIN yearly_counts USING (phrase, pub_year)
)
SELECT row_number() OVER (ORDER BY round(correlation, 9) DESC, phrase)::INT AS place, *
FROM (
    SELECT c.phrase, corr(c.part, t.part) AS correlation
    FROM curves c JOIN curves t USING (pub_year)
    WHERE t.phrase = 'thalen voric' AND c.phrase <> t.phrase
    GROUP BY ALL
    HAVING min(c.part) < max(c.part) AND min(t.part) < max(t.part)
)
QUALIFY place <= 20
