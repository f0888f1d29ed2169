SELECT request_id, table_name, request_kind, verdict,
       CASE verdict WHEN 'invalid' THEN 422 WHEN 'conflict' THEN 409 WHEN 'missing' THEN 404
                    WHEN 'created' THEN 201 ELSE 200 END AS status_code
FROM {{replayed_requests}} WHERE request_kind IN ('create', 'update', 'delete')
