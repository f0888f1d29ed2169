SELECT table_name, count(record_id) AS backlog_rows, min(watermark_at) AS oldest_pending_at,
       greatest(date_sub('second', oldest_pending_at, TIMESTAMP '2026-08-10'), 0) AS lag_seconds,
       ceil(backlog_rows / t.batch_size)::BIGINT AS page_count,
       page_count * t.poll_interval AS catch_up_seconds
FROM {{fleet_tables}} t LEFT JOIN {{fleet_backlogs}} USING (table_name)
GROUP BY table_name, t.batch_size, t.poll_interval
