WITH states AS (
    SELECT consecutive_errors, completed_at::DATE AS since,
           lead(completed_at::DATE, 1, 'infinity')
               OVER (PARTITION BY table_name ORDER BY run_no) AS until
    FROM {{run_running_totals}} JOIN sync_history USING (run_id, table_name))
SELECT run_date, count(*) AS total_tables, count(*) FILTER (consecutive_errors = 0) AS healthy,
       count(*) FILTER (consecutive_errors > 0) AS unhealthy,
       count(*) FILTER (consecutive_errors >= 3) AS long_streaks,
       if(unhealthy = 0, 'ok', 'degraded') AS overall
FROM (SELECT DISTINCT completed_at::DATE AS run_date FROM sync_history)
JOIN states ON since <= run_date AND run_date < until
GROUP BY run_date
