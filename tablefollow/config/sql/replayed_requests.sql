-- Each table's requests applied one after another. Step 0 is the stored row, if there is one.
-- "settings" is a JSON object with the values after the step, or null while the name is absent.
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY requested_at, request_id) AS step
    FROM {{checked_requests}}),
stored AS (
    SELECT table_name, to_json(c) AS settings
    FROM (SELECT * REPLACE (enabled IS NOT DISTINCT FROM 1 AS enabled),
                 coalesce(column_list, []) AS "columns", coalesce(filter_list, []) AS filters
          FROM {{decoded_config}}) c),
states AS (
    SELECT table_name, 0::BIGINT AS step,
           NULL::BIGINT AS request_id, NULL::TIMESTAMP AS requested_at,
           'stored' AS request_kind, if(settings IS NULL, NULL, 'stored') AS verdict, settings
    FROM stored FULL JOIN (SELECT DISTINCT table_name FROM requests) USING (table_name)
    UNION ALL
    SELECT r.table_name, r.step, r.request_id, r.requested_at, r.request_kind,
           CASE WHEN len(reasons) > 0 THEN 'invalid'
                WHEN r.request_kind = 'create' THEN if(s.settings IS NULL, 'created', 'conflict')
                WHEN r.request_kind = 'update' THEN if(s.settings IS NULL, 'missing', 'updated')
                WHEN r.request_kind = 'delete' THEN if(s.settings IS NULL, 'missing', 'deleted')
           END AS answer,
           CASE answer
               WHEN 'created' THEN json_merge_patch(
                   '{"enabled": true, "poll_interval": 30, "batch_size": 500,
                     "watermark_column": "updated_at", "primary_key": "id", "columns": [],
                     "filters": [], "timezone_offset": 0, "no_data_threshold": 2,
                     "backoff_multiplier": 2, "max_poll_interval": 600}', given)
               WHEN 'updated' THEN json_merge_patch(s.settings, given)
               WHEN 'deleted' THEN NULL ELSE s.settings END
    FROM states s JOIN requests r
    ON r.table_name IS NOT DISTINCT FROM s.table_name AND r.step = s.step + 1)
SELECT *, settings ->> 'dest_table' AS dest_table, (settings ->> 'enabled')::BOOLEAN AS enabled,
       (settings ->> 'poll_interval')::INT AS poll_interval,
       (settings ->> 'batch_size')::INT AS batch_size
FROM states
