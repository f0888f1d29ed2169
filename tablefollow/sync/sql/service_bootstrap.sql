WITH stored AS (
    SELECT 'existing' AS destination, table_name, source_name, source_table, dest_table, enabled,
           poll_interval, batch_size, watermark_column, primary_key, timezone_offset,
           last_synced_at, columns_json, filters_json
    FROM sync_config),
seeded (destination, source_name) AS (
    VALUES ('fresh_local', 'local'), ('fresh_prod', 'field_app'), ('existing', 'field_app'))
SELECT * FROM stored
UNION ALL
SELECT destination, 'booth_voter', source_name, 'booth_voter', 'booth_voter', 1::TINYINT, 30, 500,
       'updated_at', 'id', 330, NULL,
       (SELECT '["' || string_agg(column_name, '", "') || '"]' FROM (DESCRIBE booth_voter)),
       '["sir_verified = 1"]'
FROM seeded WHERE destination NOT IN (SELECT destination FROM stored)
