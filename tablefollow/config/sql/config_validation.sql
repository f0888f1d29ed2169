WITH checked AS (
    SELECT table_name, unnest([
        if(source_name NOT IN ('field_app', 'back_office', 'call_desk', 'web_portal', 'archive'),
           'unknown_source', NULL),
        if(column_list IS NULL, 'unreadable_columns', NULL),
        if(filter_list IS NULL, 'unreadable_filters', NULL),
        if(len(column_list) = 0, 'no_columns', NULL),
        if(len(column_list) > 0 AND (primary_key IN column_list) IS NOT TRUE,
           'key_not_listed', NULL),
        if(len(column_list) > 0 AND (watermark_column IN column_list) IS NOT TRUE,
           'watermark_not_listed', NULL),
        if(list_unique(column_list) < len(column_list), 'repeated_column', NULL),
        if(coalesce(poll_interval, 0) < 1, 'bad_poll_interval', NULL),
        if(coalesce(batch_size, 0) < 1, 'bad_batch_size', NULL),
        if(no_data_threshold < 0 OR backoff_multiplier < 1 OR max_poll_interval < 1,
           'bad_backoff', NULL)]) AS problem,
        enabled IS NOT DISTINCT FROM 1 AS is_enabled
    FROM {{decoded_config}})
SELECT * FROM checked WHERE problem IS NOT NULL
