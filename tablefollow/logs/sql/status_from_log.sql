WITH started AS (
    SELECT *, event_name IN ('sync_complete', 'no_data') AS is_success,
           event_name = 'sync_error' AS is_failure,
           coalesce(if(event_name = 'sync_complete', try_cast(row_count AS INT), 0), 0) AS copied,
           coalesce(if(event_name = 'sync_complete', try_cast(duration_ms AS INT), 0), 0) AS spent
    FROM {{log_events}}
    WHERE is_success OR is_failure OR event_name IN ('sync_start', 'idle')
    QUALIFY bool_or(event_name = 'sync_start') OVER (PARTITION BY table_name ORDER BY event_no)),
marked AS (
    SELECT *, is_failure
              AND NOT bool_or(is_success) OVER (PARTITION BY table_name ORDER BY event_no DESC)
              AS is_open
    FROM started)
SELECT table_name,
       CASE arg_max(event_name, event_no)
           WHEN 'sync_start' THEN 'running' WHEN 'sync_error' THEN 'error'
           ELSE 'idle' END AS status,
       coalesce(max(event_at) FILTER (is_success), min(event_at)) AS last_sync_at,
       (arg_max(spent, event_no) FILTER (is_success))::BIGINT AS last_sync_duration_ms,
       (arg_max(copied, event_no) FILTER (is_success))::BIGINT AS last_sync_rows,
       last(error_text ORDER BY event_no) FILTER (is_open) AS last_error,
       max(event_at) FILTER (is_failure) AS last_error_at,
       count(*) FILTER (is_open) AS consecutive_errors, sum(copied)::BIGINT AS total_rows_synced,
       status = 'error' OR consecutive_errors >= 3 AS is_unhealthy
FROM marked GROUP BY table_name
