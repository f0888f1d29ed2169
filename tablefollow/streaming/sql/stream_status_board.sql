SELECT table_name, if(streak > 0, 'error', 'idle') AS status,
       coalesce(success.completed_at, first_started_at) AS last_sync_at,
       success.rows_synced AS last_sync_rows,
       if(streak > 0, failure.error_message, NULL) AS last_error,
       failure.completed_at AS last_error_at, streak AS consecutive_errors,
       added_rows AS total_rows_synced, streak > 0 AS is_unhealthy
FROM {{run_outcomes}}
