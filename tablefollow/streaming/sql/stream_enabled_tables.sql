SELECT table_name, source_name, source_table, dest_table, poll_interval, batch_size
FROM {{config_apply_requests}} WHERE enabled
