WITH runs AS (
    SELECT *, min(run_no) FILTER (is_success) OVER later AS recovery_no,
           min(completed_at) FILTER (is_success) OVER later AS recovered_at
    FROM {{numbered_runs}}
    WINDOW later AS (PARTITION BY table_name ORDER BY run_no DESC))
SELECT arg_min(run_id, run_no) AS first_run_id, table_name, count(*) AS error_count,
       min(completed_at) AS first_error_at, max(completed_at) AS last_error_at,
       last(error_message ORDER BY run_no) AS last_error, recovered_at,
       date_sub('second', first_error_at, recovered_at) AS recovery_seconds
FROM runs WHERE NOT is_success
GROUP BY table_name, recovery_no, recovered_at
