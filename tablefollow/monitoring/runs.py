"""Shared schema, SQL expressions and helpers for run records."""

from pyspark.sql import DataFrame

from tablefollow.operators.ordered import OrderedRows, in_order
from tablefollow.operators.skew import HotKeys, find_hot_keys
from tablefollow.operators.streaks import Streak

HISTORY_SCHEMA = """
    run_id bigint, table_name string, status string, rows_synced bigint, duration_ms bigint,
    error_message string, started_at timestamp_ntz, completed_at timestamp_ntz, attempts int,
    details map<string, bigint>, last_ts timestamp_ntz, last_id string"""
RUN_ID = "xxhash64(table_name, completed_at) AS run_id"

# Runs can be written late or complete in the same second, so ordering needs both columns.
RUN_ORDER = ("completed_at", "run_id")
RUN_SORT_KEY = "struct(completed_at, run_id)"

IS_SUCCESS = "(status = 'success')"
IS_ERROR = "(status != 'success')"
HAS_SYNCED_ROWS = "(status = 'success' AND coalesce(rows_synced, 0) > 0)"
IS_EMPTY_POLL = "(status = 'success' AND coalesce(rows_synced, 0) <= 0)"

ERROR_STREAK = Streak(("table_name",), RUN_ORDER, counted=IS_ERROR, reset=IS_SUCCESS)
EMPTY_POLL_STREAK = Streak(
    ("table_name",), RUN_ORDER, counted=IS_EMPTY_POLL, reset=HAS_SYNCED_ROWS
)


def order_runs_by_table(runs: DataFrame, row_count: int | None = None) -> OrderedRows:
    """Prepare runs for per-table running aggregates."""
    return in_order(runs, ["table_name"], RUN_ORDER, row_count)


def find_hot_tables(runs: DataFrame, row_count: int | None = None) -> HotKeys:
    """Find tables whose runs must be spread across tasks to avoid join skew."""
    return find_hot_keys(runs, ["table_name"], row_count)


def with_table_columns(
    runs: DataFrame,
    table_lookup: DataFrame,
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join each run to its table's row in ``table_lookup``."""
    return find_hot_tables(runs, row_count).join(runs, table_lookup, "run_id", how)
