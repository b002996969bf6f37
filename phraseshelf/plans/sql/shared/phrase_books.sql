-- uses: scored_pairs
SELECT phrase, title, isbn13, category, avg(score) AS rating FROM scored_pairs GROUP BY ALL
