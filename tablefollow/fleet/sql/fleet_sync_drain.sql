SELECT * FROM (
    SELECT dest_table, record_id, watermark_at, row_json, table_name AS written_by
    FROM {{fleet_backlogs}}
    UNION ALL BY NAME SELECT * FROM dest_rows)
QUALIFY row_number() OVER (
    PARTITION BY dest_table, record_id ORDER BY written_by DESC NULLS LAST) = 1
