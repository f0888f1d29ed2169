SELECT table_name, (row_no - 1) // batch_size + 1 AS page_no, count(*) AS row_count,
       min(watermark_at) AS first_ts, arg_min(record_id, row_no) AS first_id,
       max(watermark_at) AS last_ts, arg_max(record_id, row_no) AS last_id
FROM {{fleet_backlogs}}
GROUP BY table_name, page_no
