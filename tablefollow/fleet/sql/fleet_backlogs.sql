SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY watermark_at, record_id) AS row_no
FROM {{fleet_rows}} WHERE is_pending
