SELECT *, (watermark_at > start_ts OR (watermark_at = start_ts AND record_id > start_id)) IS TRUE
          AS is_pending
FROM {{fleet_tables}} JOIN source_rows USING (source_name, source_table)
