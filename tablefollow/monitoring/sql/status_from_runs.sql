SELECT table_name,
       CASE WHEN streak > 0 THEN 'error' WHEN streak = 0 THEN 'idle' ELSE s.status END AS status,
       CASE WHEN success IS NOT NULL THEN success.completed_at
            WHEN s.table_name IS NULL THEN first_started_at ELSE s.last_sync_at END AS last_sync_at,
       CASE WHEN success IS NULL THEN s.last_sync_duration_ms
            WHEN success.rows_synced = 0 THEN 0
            ELSE success.duration_ms END AS last_sync_duration_ms,
       coalesce(success.rows_synced, s.last_sync_rows) AS last_sync_rows,
       CASE WHEN streak > 0 THEN failure.error_message
            WHEN streak IS NULL THEN s.last_error END AS last_error,
       coalesce(failure.completed_at, s.last_error_at) AS last_error_at,
       coalesce(streak, 0) + if(success IS NULL, coalesce(s.consecutive_errors, 0), 0)
           AS consecutive_errors,
       coalesce(added_rows, 0) + coalesce(s.total_rows_synced, 0) AS total_rows_synced
FROM sync_status s FULL JOIN {{run_outcomes}} USING (table_name)
