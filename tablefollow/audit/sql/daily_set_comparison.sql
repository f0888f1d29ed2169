-- What the daily checksums must find, from the sets themselves instead of digests.
WITH sides AS (
    SELECT table_name, record_id, watermark_at, row_json, true AS is_source FROM {{fleet_rows}}
    UNION ALL
    SELECT table_name, record_id, watermark_at, row_json, false
    FROM {{fleet_tables}} JOIN dest_rows USING (dest_table))
SELECT table_name, watermark_at::DATE AS change_date,
       count(*) FILTER (is_source) AS source_count, count(*) FILTER (NOT is_source) AS dest_count,
       count(*) = 2 * count(DISTINCT (record_id, watermark_at, row_json)) AS is_equal
FROM sides GROUP BY table_name, change_date
