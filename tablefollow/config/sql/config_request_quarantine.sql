SELECT request_id, table_name, request_kind, reasons
FROM {{checked_requests}} WHERE len(reasons) > 0
