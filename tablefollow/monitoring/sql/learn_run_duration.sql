WITH timed AS (
    SELECT source_name, rows_synced::HUGEINT AS x, duration_ms::HUGEINT AS y,
           completed_at >= '2026-08-03' AS is_test
    FROM {{numbered_runs}} JOIN sync_config USING (table_name)
    WHERE has_rows AND duration_ms IS NOT NULL),
fitted AS (
    SELECT source_name,
           (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
               AS ms_per_row,
           avg(y) - ms_per_row * avg(x) AS base_ms
    FROM timed WHERE NOT is_test GROUP BY source_name HAVING count(DISTINCT x) > 1)
SELECT source_name, count(*) FILTER (NOT is_test) AS train_runs,
       count(*) FILTER (is_test) AS test_runs, base_ms, ms_per_row,
       base_ms + 500 * ms_per_row AS page_ms,
       avg(abs(base_ms + ms_per_row * x - y)) FILTER (is_test) AS test_mae_ms
FROM timed LEFT JOIN fitted USING (source_name)
GROUP BY source_name, base_ms, ms_per_row
