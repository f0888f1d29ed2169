WITH judged AS (
    SELECT table_name,
           CASE WHEN d.record_id IS NOT NULL AND s.watermark_at IS NOT DISTINCT FROM d.watermark_at
                     AND s.row_json IS NOT DISTINCT FROM d.row_json THEN 'equal'
                WHEN s.watermark_at IS NULL THEN 'unreachable'
                WHEN is_pending THEN 'pending'
                WHEN d.record_id IS NULL THEN 'lost' ELSE 'drifted' END AS state
    FROM {{fleet_rows}} s
    LEFT JOIN dest_rows d ON s.dest_table = d.dest_table AND s.record_id = d.record_id
    UNION ALL
    SELECT table_name, 'extra' FROM {{fleet_tables}} JOIN dest_rows USING (dest_table)
    ANTI JOIN source_rows USING (source_name, source_table, record_id))
SELECT table_name,
       count(*) FILTER (state = 'equal') AS equal_rows,
       count(*) FILTER (state = 'unreachable') AS unreachable_rows,
       count(*) FILTER (state = 'pending') AS pending_rows,
       count(*) FILTER (state = 'lost') AS lost_rows,
       count(*) FILTER (state = 'drifted') AS drifted_rows,
       count(*) FILTER (state = 'extra') AS extra_rows
FROM {{fleet_tables}} LEFT JOIN judged USING (table_name)
GROUP BY table_name
