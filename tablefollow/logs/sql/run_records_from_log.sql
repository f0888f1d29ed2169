WITH records AS (
    SELECT line_id, table_name, if(event_name = 'sync_error', 'error', 'success') AS status,
           if(event_name = 'sync_complete' AND row_count BETWEEN 0 AND 2147483647, row_count, 0)
               AS rows_synced,
           coalesce(CASE
               WHEN event_name = 'sync_complete' AND duration_ms BETWEEN 0 AND 2147483647
               THEN duration_ms
               WHEN event_name = 'no_data' THEN date_sub(
                   'millisecond',
                   max(event_at) FILTER (event_name = 'sync_start') OVER past, event_at)
           END, 0) AS duration_ms,
           if(event_name = 'sync_error', error_text, NULL) AS error_message,
           date_trunc('second', event_at) AS completed_at
    FROM {{log_events}}
    WINDOW past AS (PARTITION BY table_name ORDER BY event_no)
    QUALIFY event_name IN ('sync_complete', 'no_data', 'sync_error'))
SELECT * EXCLUDE (completed_at), completed_at - to_seconds(duration_ms // 1000) AS started_at,
       completed_at
FROM records
