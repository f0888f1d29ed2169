WITH past AS (SELECT * FROM {{poll_intervals}} WHERE completed_at <= '2026-08-10'),
polls AS (
    SELECT table_name, max(completed_at) AS last_run_at,
           coalesce(last(empty_polls ORDER BY completed_at, run_id), 0) AS empty_polls
    FROM sync_config LEFT JOIN past USING (table_name) WHERE enabled = 1 GROUP BY table_name)
SELECT table_name, empty_polls, interval_seconds,
       last_run_at + to_seconds(interval_seconds) AS next_poll_at,
       (next_poll_at > '2026-08-10') IS NOT TRUE AS is_due
FROM {{intervals_of_polls}}
