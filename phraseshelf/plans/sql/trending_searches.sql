-- uses: daily_runs
SELECT d.phrase, d.log_day, d.runs, coalesce(sum(p.runs), 0)::BIGINT AS prior_runs
FROM daily_runs d
LEFT JOIN daily_runs p ON p.phrase = d.phrase AND d.log_day - p.log_day BETWEEN 1 AND 7
WHERE d.runs >= 5 AND d.log_day >= (SELECT min(log_day) + 7 FROM daily_runs)
GROUP BY d.phrase, d.log_day, d.runs
HAVING 7 * d.runs >= 3 * prior_runs
