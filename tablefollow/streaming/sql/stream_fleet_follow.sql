WITH sizes AS (SELECT dest_table, count(*) AS size FROM {{fleet_sync_drain}} GROUP BY dest_table)
SELECT table_name, t.dest_table, count(record_id) AS rows_synced,
       coalesce(max(watermark_at), t.start_ts) AS last_ts,
       coalesce(arg_max(record_id, row_no), t.start_id) AS last_id,
       coalesce(size, 0) AS dest_row_count
FROM {{fleet_tables}} t
LEFT JOIN sizes USING (dest_table) LEFT JOIN {{fleet_backlogs}} USING (table_name)
GROUP BY table_name, t.dest_table, t.start_ts, t.start_id, size
