-- The fields that the exported event lines must hold.
SELECT run_id, 'sync_start' AS event_name, table_name, started_at AS event_at FROM sync_history
UNION ALL BY NAME
SELECT run_id, if(has_rows, 'sync_complete', if(is_success, 'no_data', 'sync_error')) AS event_name,
       table_name, completed_at AS event_at,
       if(has_rows, rows_synced, NULL) AS rows_synced,
       if(has_rows, duration_ms, NULL) AS duration_ms,
       if(is_success, NULL, error_message) AS error_text, if(is_success, NULL, 1) AS retry
FROM {{numbered_runs}}
