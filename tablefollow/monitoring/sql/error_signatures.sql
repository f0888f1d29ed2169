WITH errors AS (
    SELECT *, translate(split_part(coalesce(error_message, ''), chr(10), 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS first_line
    FROM sync_history WHERE status <> 'success')
SELECT first_line.regexp_replace('[0-9]+', '#', 'g').regexp_replace('[ \t\r]+', ' ', 'g').trim(' ')
           AS signature,
       count(*) AS error_count, count(DISTINCT table_name) AS table_count,
       min(completed_at) AS first_seen_at, max(completed_at) AS last_seen_at,
       last(error_message ORDER BY completed_at, run_id) AS latest_message,
       count(*) / (SELECT count(*) FROM errors) AS error_share
FROM errors GROUP BY signature
