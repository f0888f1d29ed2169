WITH backlogs AS (
    SELECT 'booth_voter' AS name, updated_at, id, row_number() OVER (ORDER BY updated_at, id) AS n
    FROM {{voter_backlog}}
    UNION ALL
    SELECT 'calendar_entries', updated_at, id::VARCHAR, row_number() OVER (ORDER BY updated_at, id)
    FROM calendar_entries
    WHERE updated_at IS NOT NULL AND (updated_at, id) > (TIMESTAMP '2026-07-10', 0)),
stages (stage, table_name, is_followed, is_complete) AS (
    VALUES (1, 'booth_voter', true, false), (1, 'calendar_entries', true, false),
           (2, 'booth_voter', false, false), (2, 'calendar_entries', true, true),
           (3, 'booth_voter', true, true), (3, 'calendar_entries', true, true))
SELECT stage, table_name, is_followed, 'idle' AS status,
       count(id) AS total_rows_synced, count(id) AS dest_row_count,
       coalesce(max(updated_at), TIMESTAMP '2026-07-10') AS last_ts,
       coalesce(arg_max(id, n), '0') AS last_id
FROM stages LEFT JOIN backlogs ON name = table_name AND (is_complete OR n <= 500)
GROUP BY stage, table_name, is_followed
