WITH in_cycles AS (
    SELECT *, count(*) FILTER (event_name = 'sync_start')
                  OVER (PARTITION BY table_name ORDER BY event_no) AS cycle_no,
           event_name IN ('sync_complete', 'no_data', 'sync_error') AS is_ending
    FROM {{log_events}}),
marked AS (
    SELECT *, max(event_no) FILTER (event_name = 'write_start')
                  OVER (PARTITION BY table_name, cycle_no) AS last_write_no
    FROM in_cycles WHERE cycle_no > 0)
SELECT arg_min(line_id, event_no) AS line_id, table_name, min(event_at) AS started_at,
       min(event_at) FILTER (is_ending) AS ended_at,
       CASE arg_min(event_name, event_no) FILTER (is_ending)
           WHEN 'sync_complete' THEN 'success' WHEN 'no_data' THEN 'empty'
           WHEN 'sync_error' THEN 'error' ELSE 'unfinished' END AS outcome,
       count(*) FILTER (event_name = 'fetch_start') AS attempts,
       date_sub('millisecond', started_at, ended_at) AS elapsed_ms,
       date_sub('millisecond', min(event_at) FILTER (event_no = last_write_no),
                min(event_at) FILTER (event_name = 'write_complete' AND event_no > last_write_no))
           AS write_ms
FROM marked GROUP BY table_name, cycle_no
