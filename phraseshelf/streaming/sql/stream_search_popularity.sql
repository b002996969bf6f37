-- uses: daily_runs
SELECT log_day, phrase, runs, last_logged_at FROM daily_runs
