-- Each request once, with the reasons against it and the settings it gives, as one JSON object.
WITH rules (name, kind, minimum, is_required) AS (
    VALUES ('source_name', 'VARCHAR', NULL, true), ('source_table', 'VARCHAR', NULL, true),
           ('dest_table', 'VARCHAR', NULL, true), ('enabled', 'BOOLEAN', NULL, false),
           ('poll_interval', 'INT', 1, false), ('batch_size', 'INT', 1, false),
           ('watermark_column', 'VARCHAR', NULL, false), ('primary_key', 'VARCHAR', NULL, false),
           ('columns', 'ARRAY', NULL, false), ('filters', 'ARRAY', NULL, false),
           ('timezone_offset', 'INT', -2147483648, false), ('no_data_threshold', 'INT', 0, false),
           ('backoff_multiplier', 'INT', 1, false), ('max_poll_interval', 'INT', 1, false)),
requests AS (
    SELECT DISTINCT *, try_cast(body_json AS JSON) AS body,
           request_kind IN ('create', 'update') AS has_body
    FROM api_requests),
settings AS (
    SELECT *, body -> name AS given, json_type(body, name) AS given_type
    FROM requests JOIN rules ON has_body AND json_type(body) = 'OBJECT'),
judged AS (
    SELECT request_id, name, given, given_type, CASE
        WHEN given_type IS NULL THEN NOT (is_required AND request_kind = 'create')
        WHEN given_type = 'NULL' THEN request_kind = 'update'
        WHEN kind = 'INT' THEN given_type LIKE '%BIGINT' AND try_cast(given AS INT) >= minimum
        ELSE given_type = kind AND list_has_all(['VARCHAR'], json_type(given, '$[*]'))
    END AS is_fine
    FROM settings),
summed AS (
    SELECT request_id, list(name) FILTER (is_fine IS NOT TRUE) AS wrong,
           to_json(map_from_entries(list((name, given)) FILTER (given_type <> 'NULL'))) AS given
    FROM judged GROUP BY request_id)
SELECT request_id, requested_at, request_kind, table_name, coalesce(given, '{}') AS given,
       list_sort(list_concat(
           wrong,
           if(request_kind = 'create' AND table_name IS NULL, ['table_name'], []),
           if(has_body AND json_type(body) IS DISTINCT FROM 'OBJECT', ['body'], []))) AS reasons
FROM requests LEFT JOIN summed USING (request_id)
