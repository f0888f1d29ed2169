WITH compared AS (
    SELECT table_name, s.watermark_at, s.record_id,
           d.watermark_at IS NOT DISTINCT FROM s.watermark_at
               AND d.row_json IS NOT DISTINCT FROM s.row_json AS is_in_step
    FROM {{fleet_rows}} s
    LEFT JOIN dest_rows d ON s.dest_table = d.dest_table AND s.record_id = d.record_id
    WHERE s.watermark_at > TIMESTAMP '2026-07-10'
       OR (s.watermark_at = TIMESTAMP '2026-07-10' AND s.record_id > '0')),
marked AS (
    SELECT *, bool_and(is_in_step) OVER (PARTITION BY table_name ORDER BY watermark_at, record_id)
              AS is_settled
    FROM compared)
SELECT table_name,
       coalesce(max(watermark_at) FILTER (is_settled), TIMESTAMP '2026-07-10') AS last_ts,
       coalesce(last(record_id ORDER BY watermark_at, record_id) FILTER (is_settled), '0') AS last_id,
       count(*) FILTER (is_settled) AS settled_rows,
       count(*) FILTER (NOT is_settled) AS backlog_rows,
       count(*) FILTER (NOT is_in_step) AS needed_rows
FROM {{fleet_tables}} LEFT JOIN marked USING (table_name)
GROUP BY table_name
