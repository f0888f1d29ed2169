SELECT request_id, table_name, settings IS NOT NULL AS found,
       dest_table, enabled, poll_interval, batch_size
FROM {{replayed_requests}} WHERE request_kind = 'get'
