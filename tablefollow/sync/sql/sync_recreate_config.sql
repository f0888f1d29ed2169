WITH resynced AS (WITH changes AS {{changed_voters}} SELECT * FROM {{state_after_changes}}),
runs AS (
    SELECT 1 AS run_no, copied AS rows_synced, * FROM {{state_after_drain}}
    UNION ALL SELECT 2, copied, * FROM resynced
    UNION ALL SELECT 3, 0, * FROM resynced)
SELECT run_no, rows_synced, (sum(rows_synced) OVER (ORDER BY run_no))::BIGINT AS total_rows_synced,
       last_ts, last_id, dest_row_count, rows_in_step
FROM runs
