SELECT source_name, time_bucket(INTERVAL 10 MINUTE, completed_at) AS window_start,
       count(*) AS run_count, count(*) FILTER (status <> 'success') AS error_count,
       count(DISTINCT table_name) FILTER (status <> 'success') AS failing_tables
FROM sync_history JOIN sync_config USING (table_name)
GROUP BY source_name, window_start
HAVING error_count >= 3 AND error_count > run_count / 2
