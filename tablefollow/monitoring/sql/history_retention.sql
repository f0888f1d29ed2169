SELECT * EXCLUDE (is_success, has_rows, run_no) FROM {{numbered_runs}}
QUALIFY run_no > max(if(is_success, run_no, 0)) OVER (PARTITION BY table_name) - 10
