"""Parse raw log lines into typed events, and serialize run records as JSON lines.

An event is a line containing a JSON object with string fields ``event`` and ``table`` and an ISO
``timestamp``. Any other field that is missing or of the wrong type is parsed as null.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.json_values import (
    as_long,
    as_text,
    as_time,
    json_field,
    select_once,
    with_parsed_json,
)
from tablefollow.monitoring.runs import HAS_SYNCED_ROWS, IS_ERROR
from tablefollow.operators.ordered import OrderedRows, in_order

EVENT_ORDER = ("event_at", "line_id")
EVENT_SORT_KEY = "struct(event_at, line_id)"
DETAIL_COLUMNS = (
    "row_count",
    "duration_ms",
    "error_text",
    "position_ts",
    "position_id",
)

# The events that end a cycle.
TERMINAL_EVENTS = ("sync_complete", "no_data", "sync_error")

_DEDUP_KEY = ("event_name", "table_name", "event_at")
_EXPORT_SCHEMA = """
    run_id bigint, event string, `table` string, `timestamp` timestamp_ntz, rows int,
    duration_ms int, error string, retry int"""

# Line breaks that JSON allows unescaped but some log collectors treat as record delimiters.
_UNICODE_BREAKS = "\u0085\u2028\u2029"


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Deduplicate log lines and classify each as an ``event``, ``broken`` JSON or plain ``text``.

    Typed columns are populated only for events, and ``raw_text`` only for malformed lines.
    """
    is_event = " AND ".join(f"{name} IS NOT NULL" for name in _DEDUP_KEY)
    kind_expr = (
        f"if({is_event}, 'event', if(startswith(log_line, '{{'), 'broken', 'text'))"
    )
    classified_df = _extract_typed_fields(
        log_df, DETAIL_COLUMNS, "log_line"
    ).selectExpr(
        "line_id",
        f"{kind_expr} AS line_kind",
        *(
            f"if({is_event}, {name}, NULL) AS {name}"
            for name in _DEDUP_KEY + DETAIL_COLUMNS
        ),
        f"if({kind_expr} = 'broken', log_line, NULL) AS raw_text",
    )
    return classified_df.distinct()


def parse_events(
    log_df: DataFrame, detail_columns: Sequence[str] = (), names: Collection[str] = ()
) -> DataFrame:
    """Parse the events in ``names`` (all if empty) with ``detail_columns``, keeping duplicates.

    JSON parsing is the main cost, so lines are prefiltered to those that contain one of the names
    or a Unicode escape that could encode one.
    """
    if names:
        log_df = log_df.filter(F.col("log_line").rlike("|".join([*names, r"\\u"])))
    events_df = _extract_typed_fields(log_df, detail_columns).dropna(
        subset=list(_DEDUP_KEY)
    )
    return events_df.filter(F.col("event_name").isin(*names)) if names else events_df


def get_ordered_events(
    log_df: DataFrame, detail_columns: Sequence[str] = (), names: Collection[str] = ()
) -> OrderedRows:
    """Return deduplicated events, ordered within each table for running aggregates."""
    events_df = parse_events(log_df, detail_columns, names).distinct()
    return in_order(events_df, ["table_name"], EVENT_ORDER, log_df.count(), costly=True)


def runs_to_json_lines(runs_df: DataFrame) -> DataFrame:
    """Serialize each run as two JSON lines in the ``value`` column: its start and end events."""
    error_line = _to_json_line(
        "sync_error", "completed_at", "error_message AS error", "1 AS retry"
    )
    success_line = _to_json_line(
        "sync_complete", "completed_at", "rows_synced AS rows", "duration_ms"
    )
    terminal_line = (
        F.when(F.expr(IS_ERROR), error_line)
        .when(F.expr(HAS_SYNCED_ROWS), success_line)
        .otherwise(_to_json_line("no_data", "completed_at"))
    )
    escaped_line = F.col("value")
    for character in _UNICODE_BREAKS:
        escaped_line = F.replace(
            escaped_line, F.lit(character), F.lit(f"\\u{ord(character):04x}")
        )
    lines = F.explode(F.array(_to_json_line("sync_start", "started_at"), terminal_line))
    return runs_df.select(lines.alias("value")).select(escaped_line.alias("value"))


def parse_run_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`runs_to_json_lines` into columns, keeping the raw line."""
    return lines_df.select(
        F.from_json("value", _EXPORT_SCHEMA).alias("line"), "value"
    ).selectExpr(
        "line.run_id",
        "line.event AS event_name",
        "line.`table` AS table_name",
        "line.`timestamp` AS event_at",
        "line.rows AS rows_synced",
        "line.duration_ms",
        "line.error AS error_text",
        "line.retry",
        "value AS json_line",
    )


def _to_json_line(event_name: str, timestamp_column: str, *extra_fields: str) -> Column:
    timestamp_expr = (
        f"replace(CAST({timestamp_column} AS string), ' ', 'T') AS `timestamp`"
    )
    fields = ", ".join(
        [
            f"'{event_name}' AS event",
            "table_name AS `table`",
            timestamp_expr,
            "run_id",
            *extra_fields,
        ]
    )
    return F.expr(f"to_json(struct({fields}), map('ignoreNullFields', 'false'))")


def _extract_typed_fields(
    log_df: DataFrame, detail_columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    def get_event_field(event_name: str, event_path: str, default_path: str) -> str:
        return f"if(event_name = '{event_name}', {json_field('line', event_path)}, {json_field('line', default_path)})"

    detail_exprs = {
        "row_count": as_long(get_event_field("sync_complete", "rows", "row_count")),
        "duration_ms": as_long(json_field("line", "duration_ms")),
        "error_text": as_text(json_field("line", "error")),
        "position_ts": as_time(
            get_event_field("sync_start", "watermark.last_timestamp", "last_ts"), "T "
        ),
        "position_id": as_text(
            get_event_field("sync_start", "watermark.last_id", "last_id")
        ),
    }
    parsed_df = with_parsed_json(log_df, "log_line", "line")
    return select_once(
        parsed_df.selectExpr(
            "*", f"{as_text(json_field('line', 'event'))} AS event_name"
        ),
        "line_id",
        "event_name",
        *passthrough_columns,
        table_name=as_text(json_field("line", "table")),
        event_at=as_time(json_field("line", "timestamp")),
        **{name: detail_exprs[name] for name in detail_columns},
    )
