"""Tests for JSON validation in log lines and control requests. Malformed inputs are synthetic."""

from tablefollow.config.requests import parse_requests
from tablefollow.logs.events import parse_lines
from tablefollow.sources.schemas import SCHEMAS
from tests.comparing import timestamp_at, create_df

LOG_LINE_SCHEMA = "line_id long, log_line string"
EVENT = '"event":"no_data","table":"t","timestamp":"2026-08-12T10:00:00"'


def test_duplicate_json_key_uses_last_value(spark):
    extra_fields = ['"x":1,"x":2', '"unknown":{"x":1,"x":2}', '"table":"last"']
    log_df = create_df(
        spark,
        LOG_LINE_SCHEMA,
        *enumerate(f"{{{EVENT},{fields}}}" for fields in extra_fields),
    )
    parsed_df = parse_lines(log_df).orderBy("line_id").select("line_kind", "table_name")
    assert parsed_df.collect() == [("event", "t"), ("event", "t"), ("event", "last")]

    body = '{"batch_size":0,"note":1,"note":2,"batch_size":5}'
    request_df = parse_requests(
        create_df(
            spark, SCHEMAS["api_requests"], (1, timestamp_at(0), "update", "t", body)
        )
    )
    assert request_df.select("batch_size", "reasons").collect() == [(5, [])]


def test_rejects_trailing_content_after_json_value(spark):
    suffixes = [',{"end_of_text":null}', ',"x"]', "]", " 1", ",", "{}"]
    log_df = create_df(
        spark,
        LOG_LINE_SCHEMA,
        *enumerate(f"{{{EVENT}}}{suffix}" for suffix in suffixes),
    )
    assert {row.line_kind for row in parse_lines(log_df).collect()} == {"broken"}
