SELECT line_id,
       if(event_no IS NOT NULL, 'event', if(log_line[1] = '{', 'broken', 'text')) AS line_kind,
       e.* EXCLUDE (line_id, event_no)
FROM (SELECT DISTINCT line_id, log_line FROM sync_log) LEFT JOIN {{log_events}} e USING (line_id)
