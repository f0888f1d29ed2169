WITH winners AS (
    SELECT * FROM {{fleet_rows}}
    QUALIFY table_name = max(table_name) OVER (PARTITION BY dest_table, record_id))
SELECT table_name, s.record_id, s.dest_table, s.watermark_at, s.row_json,
       if(d.record_id IS NULL, 'missing', 'different') AS reason
FROM winners s
LEFT JOIN dest_rows d ON s.dest_table = d.dest_table AND s.record_id = d.record_id
WHERE NOT is_pending
  AND (d.record_id IS NULL OR s.watermark_at IS DISTINCT FROM d.watermark_at
       OR s.row_json IS DISTINCT FROM d.row_json)
