SELECT table_name, date_trunc('hour', event_at) AS hour_start,
       count(*) FILTER (event_name = 'sync_start') AS cycles_started,
       count(*) FILTER (event_name = 'sync_complete') AS data_cycles,
       count(*) FILTER (event_name = 'no_data') AS empty_cycles,
       count(*) FILTER (event_name = 'sync_error') AS failed_cycles,
       coalesce(sum(try_cast(row_count AS INT)) FILTER (event_name = 'sync_complete'), 0)::BIGINT
           AS rows_synced
FROM {{log_events}} GROUP BY table_name, hour_start
