SELECT table_name, empty_polls, interval_seconds,
       completed_at + to_seconds(interval_seconds) AS next_poll_at
FROM {{poll_intervals}}
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY completed_at DESC, run_id DESC) = 1
