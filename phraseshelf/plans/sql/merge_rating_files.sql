SELECT line, count(*) AS copies
FROM rating_lines
WHERE file_name LIKE '%.csv' AND file_name <> 'merged.csv'
GROUP BY ALL
