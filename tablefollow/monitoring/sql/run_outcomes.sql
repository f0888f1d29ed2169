-- Per table: its first start, last success, last failure, errors since that success, and rows.
SELECT table_name, arg_min(started_at, run_no) AS first_started_at,
       arg_max(run, run_no) FILTER (is_success) AS success,
       arg_max(run, run_no) FILTER (NOT is_success) AS failure,
       count(*) - max(if(is_success, run_no, 0)) AS streak,
       coalesce(sum(rows_synced) FILTER (is_success), 0)::BIGINT AS added_rows
FROM (SELECT * REPLACE (coalesce(rows_synced, 0)::BIGINT AS rows_synced,
                        coalesce(duration_ms, 0)::BIGINT AS duration_ms)
      FROM {{numbered_runs}}) run
GROUP BY table_name
