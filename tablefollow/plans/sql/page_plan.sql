WITH cut AS (
    SELECT chunk_no AS page_no, count(*) AS row_count,
           min(updated_at) AS first_ts, arg_min(id, row_no) AS first_id,
           max(updated_at) AS last_ts, arg_max(id, row_no) AS last_id
    FROM {{chunked_backlog_export}} GROUP BY chunk_no)
SELECT page_no, row_count,
       lag(last_ts, 1, TIMESTAMP '2026-07-10') OVER (ORDER BY page_no) AS after_ts,
       lag(last_id, 1, '0') OVER (ORDER BY page_no) AS after_id,
       first_ts, first_id, last_ts, last_id
FROM cut
