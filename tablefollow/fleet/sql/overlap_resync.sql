SELECT table_name, s.record_id, s.dest_table, s.watermark_at, s.row_json,
       if(d.record_id IS NULL, 'missing', 'different') AS reason
FROM {{fleet_rows}} s
LEFT JOIN dest_rows d ON s.dest_table = d.dest_table AND s.record_id = d.record_id
WHERE NOT is_pending AND s.watermark_at >= start_ts - INTERVAL 24 HOUR
  AND (s.watermark_at IS DISTINCT FROM d.watermark_at OR s.row_json IS DISTINCT FROM d.row_json)
