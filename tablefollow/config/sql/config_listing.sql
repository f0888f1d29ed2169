WITH listed AS (
    SELECT *, unnest(if(enabled = 1, ['all', 'enabled'], ['all'])) AS listing
    FROM {{decoded_config}})
SELECT listing, table_name, row_number() OVER (PARTITION BY listing ORDER BY table_name) AS list_no,
       count(*) OVER (PARTITION BY listing) AS total, source_name, source_table, dest_table,
       coalesce(enabled, 0) <> 0 AS enabled, poll_interval, batch_size, watermark_column,
       primary_key, column_list, filter_list, timezone_offset,
       coalesce(no_data_threshold, 2) AS no_data_threshold,
       if(backoff_multiplier <> 0, backoff_multiplier, 2) AS backoff_multiplier,
       if(max_poll_interval <> 0, max_poll_interval, 600) AS max_poll_interval
FROM listed
