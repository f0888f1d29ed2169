"""Rebuild sync cycles, run records and live status from log events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import (
    add_seconds,
    floor_time,
    millis_between,
    seconds_between,
    time_column,
)
from tablefollow.logs.events import (
    TERMINAL_EVENTS,
    EVENT_SORT_KEY,
    parse_events,
    get_ordered_events,
)
from tablefollow.monitoring.status import IS_UNHEALTHY, merge_summaries, apply_summaries
from tablefollow.operators.ordered import count_if, last_non_null
from tablefollow.operators.skew import find_hot_keys
from tablefollow.sources.table import Table
from tablefollow.workspace import materialize

_IS_START = "event_name = 'sync_start'"
_IS_FAILURE = "event_name = 'sync_error'"
_IS_SUCCESS = "event_name IN ('sync_complete', 'no_data')"
_IS_TERMINAL = f"({_IS_SUCCESS} OR {_IS_FAILURE})"


def build_cycles(log_df: DataFrame) -> DataFrame:
    """Return one row per ``sync_start``, summarizing the table's events until its next start."""
    event_names = (
        "sync_start",
        "fetch_start",
        "write_start",
        "write_complete",
        *TERMINAL_EVENTS,
    )
    events = get_ordered_events(log_df, names=event_names).running(
        cycle=last_non_null(f"if({_IS_START}, {EVENT_SORT_KEY}, NULL)"),
        write=last_non_null(f"if(event_name = 'write_start', {EVENT_SORT_KEY}, NULL)"),
    )
    is_write_complete = F.col("event_name") == "write_complete"
    aggregates = to_aliased_columns(
        ending=f"min(if({_IS_TERMINAL}, struct(event_at, line_id, event_name), NULL))",
        attempts="count_if(event_name = 'fetch_start')",
        # Negate the duration so max() picks the cycle's last write and its earliest completion.
        write_ms="-max(if(write > cycle, struct(write, -write_ms AS negated), NULL)).negated",
    )
    outcome_expr = """CASE ending.event_name WHEN 'sync_complete' THEN 'success'
        WHEN 'no_data' THEN 'empty' WHEN 'sync_error' THEN 'error' ELSE 'unfinished' END"""
    return (
        events.rows.filter("cycle IS NOT NULL")
        .withColumn(
            "write_ms",
            F.when(is_write_complete, millis_between("write.event_at", "event_at")),
        )
        .groupBy("table_name", "cycle")
        .agg(*aggregates)
        .select(
            "cycle.line_id",
            "table_name",
            *to_aliased_columns(
                started_at="cycle.event_at",
                ended_at="ending.event_at",
                outcome=outcome_expr,
            ),
            "attempts",
            millis_between("cycle.event_at", "ending.event_at").alias("elapsed_ms"),
            "write_ms",
        )
    )


def build_event_trails(log_df: DataFrame) -> DataFrame:
    """Return the ordered event names, row counts and last id per table and cycle number."""
    detail_columns = ("row_count", "position_id")
    events = get_ordered_events(log_df, detail_columns).running(
        cycle_no=count_if(_IS_START)
    )
    aggregates = to_aliased_columns(
        event_names=f"sort_array(collect_list(struct({EVENT_SORT_KEY}, event_name))).event_name",
        fetched_rows="max(if(event_name = 'fetch_complete', row_count, NULL))",
        written_rows="max(if(event_name = 'write_start', row_count, NULL))",
        last_id="max(if(event_name = 'watermark', position_id, NULL))",
    )
    return (
        events.rows.filter("cycle_no > 0")
        .groupBy("table_name", "cycle_no")
        .agg(*aggregates)
    )


def build_run_records(log_df: DataFrame) -> DataFrame:
    """Build a run history record for each terminal event."""

    def get_reported_metric(column: str):
        non_negative_expr = f"greatest(try_cast({column} AS int), 0L)"
        return F.expr(f"if(event_name = 'sync_complete', {non_negative_expr}, 0L)")

    detail_columns = ("row_count", "duration_ms", "error_text")
    events = get_ordered_events(
        log_df, detail_columns, ("sync_start", *TERMINAL_EVENTS)
    ).running(polled_at=last_non_null(f"if({_IS_START}, event_at, NULL)"))
    # An empty poll reports no duration, so measure it from the start event.
    empty_poll_ms = F.when(
        F.col("event_name") == "no_data", millis_between("polled_at", "event_at")
    )
    duration_ms = F.coalesce(empty_poll_ms, get_reported_metric("duration_ms"))
    completed_at = floor_time("event_at", 1)
    return events.rows.filter(_IS_TERMINAL).select(
        "line_id",
        "table_name",
        F.expr(f"if({_IS_FAILURE}, 'error', 'success') AS status"),
        get_reported_metric("row_count").alias("rows_synced"),
        duration_ms.alias("duration_ms"),
        F.expr(f"if({_IS_FAILURE}, error_text, NULL) AS error_message"),
        add_seconds(completed_at, -F.floor(duration_ms / 1000)).alias("started_at"),
        completed_at.alias("completed_at"),
    )


def restore_runs(history: Table, log_df: DataFrame) -> DataFrame:
    """Append the log's run records to ``history`` and return the appended rows.

    ``history`` must have a ``line_id`` column, which is used to skip lines already loaded.
    """
    records_df = build_run_records(log_df)
    existing_df = history.read().filter("line_id IS NOT NULL")
    new_df = records_df.join(existing_df, "line_id", "left_anti")
    write_result = history.append(
        new_df.selectExpr("xxhash64('line', line_id) AS run_id", "*")
    )
    return write_result.rows().select(records_df.columns)


def get_live_status(log_df: DataFrame) -> DataFrame:
    """Derive each table's current status from its events, including running and stopped states.

    Events before a table's first ``sync_start`` are ignored.
    """
    detail_columns = ("row_count", "duration_ms", "error_text")
    events_df = (
        get_ordered_events(
            log_df, detail_columns, ("sync_start", "idle", *TERMINAL_EVENTS)
        )
        .running(starts=count_if(_IS_START), errors=count_if(_IS_FAILURE))
        .rows.filter("starts > 0")
    )
    common_fields = "event_at AS at, line_id AS seq, errors"
    row_count_expr, duration_expr = (
        f"if(event_name = 'sync_complete', coalesce(try_cast({name} AS int), 0L), 0L)"
        for name in ("row_count", "duration_ms")
    )
    status_expr = f"CASE WHEN {_IS_START} THEN 'running' WHEN {_IS_FAILURE} THEN 'error' ELSE 'idle' END"
    summaries_df = events_df.selectExpr(
        "table_name",
        f"struct({common_fields}, event_at AS started_at) AS earliest",
        f"struct({common_fields}, {status_expr} AS status) AS newest",
        f"if({_IS_SUCCESS}, struct({common_fields}, {row_count_expr} AS rows, {duration_expr} AS ms), NULL) AS success",
        f"if({_IS_FAILURE}, struct({common_fields}, error_text AS message), NULL) AS failure",
        f"{row_count_expr} AS added_rows",
    )
    open_errors_expr = (
        "newest.errors - coalesce(success.errors, earliest.errors) AS open_errors"
    )
    merged_df = merge_summaries(summaries_df).selectExpr("*", open_errors_expr)
    return apply_summaries(merged_df).selectExpr("*", f"{IS_UNHEALTHY} AS is_unhealthy")


def find_stuck_tables(
    log_df: DataFrame, now: datetime, timeout: timedelta
) -> DataFrame:
    """Return tables whose latest cycle started more than ``timeout`` ago and has not ended."""
    events_df = materialize(
        parse_events(log_df).filter(F.col("event_at") <= time_column(now))
    )
    aggregates = to_aliased_columns(
        start=f"max(if({_IS_START}, {EVENT_SORT_KEY}, NULL))",
        stop=f"max(if({_IS_TERMINAL} OR event_name = 'idle', {EVENT_SORT_KEY}, NULL))",
        last_event=f"max_by(event_name, {EVENT_SORT_KEY})",
    )
    stuck_tables_df = (
        events_df.groupBy("table_name")
        .agg(*aggregates)
        .filter("stop IS NULL OR stop < start")
        .filter(F.col("start.event_at") < time_column(now - timeout))
    )
    start_events_df = events_df.filter(f"{_IS_START} OR event_name = 'fetch_start'")
    return (
        find_hot_keys(events_df, ["table_name"])
        .join(start_events_df, stuck_tables_df, "line_id")
        .filter(f"{EVENT_SORT_KEY} >= start")
        .groupBy(
            "table_name",
            F.col("start.event_at").alias("started_at"),
            seconds_between("start.event_at", now).alias("stuck_seconds"),
            "last_event",
        )
        .agg(
            *to_aliased_columns(
                attempts="count(DISTINCT if(event_name = 'fetch_start', line_id, NULL))"
            )
        )
    )
