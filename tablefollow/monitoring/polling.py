"""Per-table polling schedules derived from run history."""

from dataclasses import fields
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.config.rules import usable_column
from tablefollow.functions.backoff import Backoff, interval_after
from tablefollow.functions.times import add_seconds, seconds_between, time_column
from tablefollow.monitoring.runs import (
    HAS_SYNCED_ROWS,
    EMPTY_POLL_STREAK,
    IS_EMPTY_POLL,
    RUN_SORT_KEY,
    find_hot_tables,
    order_runs_by_table,
)
from tablefollow.operators.ordered import last_non_null

BACKOFF_SETTINGS = tuple(field.name for field in fields(Backoff))


def compute_poll_intervals(runs: DataFrame, config: DataFrame) -> DataFrame:
    """Compute the empty poll count and the resulting polling interval after each run.

    The count resets when a run syncs rows. Failed runs leave it unchanged.
    """
    run_count = runs.count()
    with_streaks = order_runs_by_table(runs, run_count).streak(
        "empty_polls", IS_EMPTY_POLL, HAS_SYNCED_ROWS
    )
    joined = find_hot_tables(runs, run_count).join(
        with_streaks.rows, _select_backoff_settings(config), "run_id", "left"
    )
    return with_interval(joined).select(
        "run_id", "table_name", "completed_at", "empty_polls", "interval_seconds"
    )


def find_overdue_runs(
    runs: DataFrame, config: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Find runs that started more than ``tolerance`` late, given the previous run's interval."""
    run_count = runs.count()
    with_streaks = order_runs_by_table(runs, run_count).streak(
        "empty_polls",
        IS_EMPTY_POLL,
        HAS_SYNCED_ROWS,
        before=True,
        previous=last_non_null(RUN_SORT_KEY, True),
    )
    joined = find_hot_tables(runs, run_count).join(
        with_streaks.rows, _select_backoff_settings(config), "run_id", "left"
    )
    return (
        with_interval(joined)
        .withColumn(
            "expected_at",
            add_seconds("previous.completed_at", F.col("interval_seconds")),
        )
        .filter(F.col("started_at") - F.col("expected_at") > F.lit(tolerance))
        .select(
            "run_id",
            "table_name",
            F.col("previous.run_id").alias("previous_run_id"),
            "expected_at",
            "started_at",
            seconds_between("expected_at", "started_at").alias("overdue_seconds"),
        )
    )


def schedule(
    last_runs: DataFrame, empty_streaks: DataFrame, config: DataFrame
) -> DataFrame:
    """Compute each table's next poll from ``last_run_at`` and its empty poll streak ``length``."""
    joined = (
        last_runs.join(empty_streaks, "table_name", "left")
        .selectExpr("table_name", "last_run_at", "coalesce(length, 0) AS empty_polls")
        .join(_select_backoff_settings(config), "table_name", "left")
    )
    next_poll_at = add_seconds("last_run_at", F.col("interval_seconds"))
    return with_interval(joined).withColumn("next_poll_at", next_poll_at)


def compute_due_status(runs: DataFrame, config: DataFrame, now: datetime) -> DataFrame:
    """Flag whether each enabled table is due at ``now``. Tables that have never run are due."""
    past_runs = runs.filter(F.col("completed_at") <= time_column(now))
    last_runs = past_runs.groupBy("table_name").agg(
        F.max("completed_at").alias("last_run_at")
    )
    enabled_tables = config.filter("enabled = 1").select("table_name")
    streak_markers = EMPTY_POLL_STREAK.open_marks(
        EMPTY_POLL_STREAK.marks(past_runs), find_hot_tables(runs)
    )
    streaks = EMPTY_POLL_STREAK.lengths(streak_markers, "length")
    return (
        schedule(enabled_tables.join(last_runs, "table_name", "left"), streaks, config)
        .withColumn(
            "is_due", F.coalesce(F.col("next_poll_at") <= time_column(now), F.lit(True))
        )
        .drop("last_run_at")
    )


def _select_backoff_settings(config: DataFrame) -> DataFrame:
    return config.select("table_name", *BACKOFF_SETTINGS)


def with_interval(df: DataFrame) -> DataFrame:
    """Replace the backoff setting columns with ``interval_seconds``, based on ``empty_polls``."""
    other_cols = [name for name in df.columns if name not in BACKOFF_SETTINGS]
    sanitized = df.select(*other_cols, *map(usable_column, BACKOFF_SETTINGS))
    return sanitized.select(
        *other_cols, interval_after("empty_polls").alias("interval_seconds")
    )
