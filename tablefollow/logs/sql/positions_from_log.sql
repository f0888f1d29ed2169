WITH advances AS (
    SELECT table_name, count(*) AS advances, arg_max(position_ts, event_no) AS logged_ts,
           arg_max(position_id, event_no) AS logged_id
    FROM {{log_events}}
    WHERE event_name = 'watermark' AND position_ts IS NOT NULL AND position_id IS NOT NULL
    GROUP BY table_name)
SELECT table_name, coalesce(logged_ts, last_synced_at, TIMESTAMP '2026-07-10') AS last_ts,
       coalesce(nullif(coalesce(logged_id, if(last_synced_at IS NULL, '', last_record_id)), ''),
                '0')
           AS last_id,
       if(advances > 0, 'log', if(last_synced_at IS NULL, 'default', 'stored')) AS origin,
       coalesce(advances, 0) AS advance_count
FROM sync_config LEFT JOIN advances USING (table_name)
