SELECT table_name, settings ->> 'source_name' AS source_name,
       settings ->> 'source_table' AS source_table, dest_table, enabled, poll_interval, batch_size,
       settings ->> 'watermark_column' AS watermark_column,
       settings ->> 'primary_key' AS primary_key,
       settings ->> '$.columns[*]' AS column_list, settings ->> '$.filters[*]' AS filter_list,
       (settings ->> 'timezone_offset')::INT AS timezone_offset,
       (settings ->> 'no_data_threshold')::INT AS no_data_threshold,
       (settings ->> 'backoff_multiplier')::INT AS backoff_multiplier,
       (settings ->> 'max_poll_interval')::INT AS max_poll_interval,
       (settings ->> 'last_synced_at')::TIMESTAMP AS last_synced_at,
       settings ->> 'last_record_id' AS last_record_id
FROM {{replayed_requests}}
QUALIFY step = max(step) OVER (PARTITION BY table_name) AND settings IS NOT NULL
