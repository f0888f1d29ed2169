WITH changes AS (
    SELECT *, (enabled IS TRUE)::INT
              - lag((enabled IS TRUE)::INT, 1, 0) OVER (PARTITION BY table_name ORDER BY step)
              AS change
    FROM {{replayed_requests}})
SELECT request_id, table_name, if(enabled, 'cancel_requested', 'not_running') AS verdict,
       (sum(change) OVER (ORDER BY requested_at NULLS FIRST, request_id))::BIGINT AS running_tables
FROM changes QUALIFY request_kind = 'cancel'
