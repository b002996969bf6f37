-- uses: daily_runs
SELECT log_day, row_number() OVER (PARTITION BY log_day ORDER BY runs DESC, phrase)::INT AS place,
    phrase, runs, runs / sum(runs) OVER (PARTITION BY log_day) AS share
FROM daily_runs
QUALIFY place <= 10
