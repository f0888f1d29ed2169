WITH current_cycles AS (
    SELECT * FROM {{log_events}} WHERE event_at <= '2026-08-17'
    QUALIFY event_no
            >= max(event_no) FILTER (event_name = 'sync_start') OVER (PARTITION BY table_name))
SELECT table_name, min(event_at) AS started_at,
       date_sub('second', started_at, TIMESTAMP '2026-08-17') AS stuck_seconds,
       arg_max(event_name, event_no) AS last_event,
       count(*) FILTER (event_name = 'fetch_start') AS attempts
FROM current_cycles GROUP BY table_name
HAVING started_at + INTERVAL 300 SECOND < TIMESTAMP '2026-08-17'
   AND NOT bool_or(event_name IN ('sync_complete', 'no_data', 'sync_error', 'idle'))
