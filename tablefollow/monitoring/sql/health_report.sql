WITH judged AS (
    SELECT table_name,
           row_number() OVER (ORDER BY last_sync_at DESC NULLS LAST, table_name) AS list_no,
           status, last_sync_at, last_error,
           coalesce(consecutive_errors, 0)::BIGINT AS consecutive_errors,
           (consecutive_errors >= 3 OR status = 'error') IS TRUE AS is_unhealthy
    FROM sync_status)
SELECT *, count(*) OVER () AS total_tables, count(*) FILTER (NOT is_unhealthy) OVER () AS healthy,
       count(*) FILTER (is_unhealthy) OVER () AS unhealthy,
       if(unhealthy = 0, 'ok', 'degraded') AS overall
FROM judged
