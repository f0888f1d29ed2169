SELECT run_id, table_name, lag(run_id) OVER runs AS previous_run_id,
       lag(completed_at + to_seconds(interval_seconds)) OVER runs AS expected_at,
       started_at, date_sub('second', expected_at, started_at) AS overdue_seconds
FROM {{poll_intervals}} JOIN sync_history USING (run_id, table_name, completed_at)
WINDOW runs AS (PARTITION BY table_name ORDER BY completed_at, run_id)
QUALIFY started_at > expected_at + INTERVAL 300 SECOND
