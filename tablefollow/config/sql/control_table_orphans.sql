WITH names AS (
    SELECT table_name FROM sync_config
    UNION SELECT table_name FROM sync_status
    UNION SELECT table_name FROM sync_history),
facts AS (
    SELECT table_name, table_name IN (SELECT table_name FROM sync_config) AS has_config,
           table_name IN (SELECT table_name FROM sync_status) AS has_status,
           count(run_id) AS run_count, max(completed_at) AS last_run_at
    FROM names LEFT JOIN sync_history USING (table_name) GROUP BY table_name)
SELECT *, if(NOT has_config, 'orphan', if(run_count = 0, 'never_ran', 'no_status')) AS finding
FROM facts WHERE NOT (has_config AND has_status AND run_count > 0)
