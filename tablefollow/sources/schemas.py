"""Schemas of the input tables read by the built-in jobs."""

# The default source table's columns and types, in order.
VOTER_TYPES = {
    "id": "string",
    "booth_id": "string",
    "assembly_id": "int",
    "parliament_id": "int",
    "voter_id": "string",
    "serial_no": "int",
    "kss_id": "string",
    "sir_verified": "tinyint",
    "form_submitted_to_blo": "int",
    "blo_digitized": "int",
    "sir_verified_by": "string",
    "sir_verified_role": "string",
    "sir_caste_category": "string",
    "sir_political_party_id": "string",
    "sir_caste_id": "string",
    "is_enumiration_form_submitted": "tinyint",
    "sir_mobile_number": "string",
    "sir_latitude": "string",
    "sir_longitude": "string",
    "file_path": "string",
    "sir_status": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "positive": "int",
}
VOTER_COLUMNS = tuple(VOTER_TYPES)

_VOTER = ", ".join(f"{name} {sql_type}" for name, sql_type in VOTER_TYPES.items())

SCHEMAS = {
    "booth_voter": _VOTER,
    "booth_voter_dest": f"{_VOTER}, review_note string",
    "booth_voter_feed": f"change_id bigint, source_name string, arrived_at timestamp_ntz, {_VOTER}",
    "calendar_entries": """
        id bigint, slug string, title string, details string, event_date date, fee decimal(18, 4),
        rating double, is_public boolean, tags array<string>,
        venue struct<hall: string, seats: int>, thumbnail binary, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "source_rows": """
        record_id string, source_name string, source_table string, watermark_at timestamp_ntz,
        row_json string""",
    "dest_rows": "record_id string, dest_table string, watermark_at timestamp_ntz, row_json string",
    "sync_config": """
        table_name string, source_name string, source_table string, dest_table string,
        enabled tinyint, poll_interval int, batch_size int, watermark_column string,
        primary_key string, columns_json string, filters_json string, timezone_offset int,
        no_data_threshold int, backoff_multiplier int, max_poll_interval int,
        last_synced_at timestamp_ntz, last_record_id string, inserted_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "sync_status": """
        table_name string, status string, last_sync_at timestamp_ntz, last_sync_duration_ms int,
        last_sync_rows int, last_error string, last_error_at timestamp_ntz, consecutive_errors int,
        total_rows_synced bigint, updated_at timestamp_ntz""",
    "sync_history": """
        run_id bigint, table_name string, status string, rows_synced int, duration_ms int,
        error_message string, started_at timestamp_ntz, completed_at timestamp_ntz""",
    "sync_log": "line_id bigint, shipped_at timestamp_ntz, log_line string",
    "api_requests": """
        request_id bigint, requested_at timestamp_ntz, request_kind string, table_name string,
        body_json string""",
}
