-- The enabled tables, with their starting position and usable settings.
SELECT table_name, source_name, source_table, dest_table,
       coalesce(last_synced_at, TIMESTAMP '2026-07-10') AS start_ts,
       if(last_synced_at IS NOT NULL AND last_record_id <> '', last_record_id, '0') AS start_id,
       if(batch_size >= 1, batch_size, 500) AS batch_size,
       if(poll_interval >= 1, poll_interval, 30) AS poll_interval
FROM sync_config WHERE enabled = 1
