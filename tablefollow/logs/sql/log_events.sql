-- The distinct events with their typed fields, numbered within their table.
WITH lines AS (
    SELECT DISTINCT line_id, try_cast(log_line AS JSON) AS j FROM sync_log),
picked AS (
    SELECT line_id,
           j -> 'event' AS event_name, j -> 'table' AS table_name, j -> 'timestamp' AS stamp,
           j -> 'error' AS error_text, j -> 'duration_ms' AS duration_ms,
           if((j ->> 'event') = 'sync_complete', j.rows, j.row_count) AS row_count,
           if((j ->> 'event') = 'sync_start', j.watermark.last_timestamp, j.last_ts) AS reported,
           if((j ->> 'event') = 'sync_start', j.watermark.last_id, j.last_id) AS position_id
    FROM lines),
texts AS (
    SELECT line_id,
           if(json_type(event_name) = 'VARCHAR', event_name ->> '$', NULL) AS event_name,
           if(json_type(table_name) = 'VARCHAR', table_name ->> '$', NULL) AS table_name,
           stamp ->> '$' AS stamp, replace(reported ->> '$', ' ', 'T') AS reported,
           if(json_type(row_count) LIKE '%BIGINT', try_cast(row_count AS BIGINT), NULL)
               AS row_count,
           if(json_type(duration_ms) LIKE '%BIGINT', try_cast(duration_ms AS BIGINT), NULL)
               AS duration_ms,
           if(json_type(error_text) = 'VARCHAR', error_text ->> '$', NULL) AS error_text,
           if(json_type(position_id) = 'VARCHAR', position_id ->> '$', NULL) AS position_id,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS iso
    FROM picked),
typed AS (
    SELECT line_id, event_name, table_name,
           if(regexp_full_match(stamp, iso), try_cast(stamp AS TIMESTAMP), NULL) AS event_at,
           row_count, duration_ms, error_text,
           if(regexp_full_match(reported, iso), try_cast(reported AS TIMESTAMP), NULL)
               AS position_ts,
           position_id
    FROM texts)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY event_at, line_id) AS event_no
FROM typed WHERE event_name IS NOT NULL AND table_name IS NOT NULL AND event_at IS NOT NULL
