WITH days AS (
    SELECT source_name, completed_at::DATE AS run_date, count(*) AS run_count,
           count(DISTINCT table_name) AS table_count,
           count(*) FILTER (NOT is_success) AS error_runs,
           count(*) FILTER (is_success AND NOT has_rows) AS empty_polls,
           count(*) FILTER (has_rows AND r.rows_synced >= if(batch_size >= 1, batch_size, 500))
               AS full_pages,
           coalesce(sum(r.rows_synced) FILTER (has_rows), 0)::BIGINT AS rows_synced,
           sum(duration_ms) FILTER (has_rows) AS spent_ms
    FROM {{numbered_runs}} r LEFT JOIN sync_config USING (table_name)
    GROUP BY source_name, run_date)
SELECT * EXCLUDE (spent_ms),
       if(spent_ms > 0, 1000 * rows_synced / spent_ms, NULL) AS rows_per_second
FROM days
