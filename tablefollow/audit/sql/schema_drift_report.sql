WITH readable AS (
    SELECT table_name, watermark_at, column_list, json_keys(document) AS fields,
           count(*) OVER (PARTITION BY table_name) AS readable_rows
    FROM {{decoded_config}}
    JOIN (SELECT *, try_cast(row_json AS JSON) AS document FROM source_rows)
    USING (source_name, source_table)
    WHERE enabled = 1 AND len(column_list) > 0 AND json_type(document) = 'OBJECT'),
cells AS (SELECT *, unnest(list_distinct(column_list || fields)) AS column_name FROM readable)
SELECT table_name, column_name,
       if(column_name IN fields, 'not_synced', 'missing_at_source') AS finding,
       count(*) AS affected_rows, readable_rows, min(watermark_at) AS first_affected_at
FROM cells WHERE (column_name IN fields) <> (column_name IN column_list)
GROUP BY ALL
