SELECT line_id, table_name, event_name, event_at,
       lag(position_ts) OVER reports AS from_ts, lag(position_id) OVER reports AS from_id,
       position_ts AS to_ts, position_id AS to_id
FROM {{log_events}}
WHERE event_name IN ('watermark', 'sync_start')
  AND position_ts IS NOT NULL AND position_id IS NOT NULL
WINDOW reports AS (PARTITION BY table_name ORDER BY event_no)
QUALIFY to_ts < from_ts OR (to_ts = from_ts AND to_id < from_id)
