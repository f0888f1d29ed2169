WITH polled AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS poll_at,
           if(updated_at IS NULL, NULL, {ts: updated_at, id: id}) AS pair
    FROM {{feed_versions}} WHERE sir_verified = 1),
positioned AS (
    SELECT *,
           greatest({ts: TIMESTAMP '2026-07-10', id: '0'}, max(pair) OVER earlier_polls) AS reached
    FROM polled
    WINDOW earlier_polls AS (PARTITION BY source_name ORDER BY poll_at
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT change_id, source_name, id, poll_at, reached.ts AS position_ts,
       if(pair IS NULL, 'null_watermark', 'late') AS reason,
       date_sub('second', updated_at, reached.ts) AS behind_seconds
FROM positioned WHERE pair IS NULL OR pair <= reached
