SELECT *, status = 'success' AS is_success, is_success AND coalesce(rows_synced, 0) > 0 AS has_rows,
       row_number() OVER (PARTITION BY table_name ORDER BY completed_at, run_id) AS run_no
FROM sync_history
