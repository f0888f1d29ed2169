SELECT table_name, count(*) FILTER (verdict IN ('created', 'updated')) OVER steps AS version_no,
       request_id, requested_at AS valid_from, lead(requested_at) OVER steps AS valid_to,
       enabled, poll_interval, batch_size
FROM {{replayed_requests}}
WHERE verdict IN ('stored', 'created', 'updated', 'deleted')
WINDOW steps AS (PARTITION BY table_name ORDER BY step)
QUALIFY verdict <> 'deleted'
