WITH runs AS (
    SELECT *, count(*) FILTER (is_success) OVER later AS later_successes,
           min(completed_at) FILTER (is_success) OVER later AS recovered_at
    FROM {{numbered_runs}} JOIN sync_config USING (table_name)
    WINDOW later AS (PARTITION BY source_name ORDER BY completed_at DESC, run_id DESC))
SELECT first(run_id ORDER BY completed_at, run_id) AS first_run_id, source_name,
       count(*) AS error_count, count(DISTINCT table_name) AS table_count,
       min(completed_at) AS first_error_at, max(completed_at) AS last_error_at, recovered_at
FROM runs WHERE NOT is_success
GROUP BY source_name, later_successes, recovered_at
HAVING error_count >= 3 AND table_count >= 2
