SELECT run_id, table_name, run_no,
       coalesce(sum(rows_synced) FILTER (is_success) OVER so_far, 0)::BIGINT AS total_rows_synced,
       run_no - max(if(is_success, run_no, 0)) OVER so_far AS consecutive_errors,
       max(completed_at) FILTER (is_success) OVER so_far AS last_success_at
FROM {{numbered_runs}}
WINDOW so_far AS (PARTITION BY table_name ORDER BY run_no)
