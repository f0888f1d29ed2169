"""Group failed runs into streaks of consecutive failures and by error signature."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import seconds_between
from tablefollow.monitoring.runs import (
    IS_ERROR,
    IS_SUCCESS,
    RUN_ORDER,
    RUN_SORT_KEY,
    order_runs_by_table,
    with_table_columns,
)
from tablefollow.operators.ordered import OrderedRows, count_if, in_order, last_non_null

_RUN_WITH_MESSAGE = "struct(completed_at, run_id, error_message)"


def find_failure_episodes(runs_df: DataFrame) -> DataFrame:
    """Return each table's failure streaks with their error count and time to recovery."""
    last_failure_expr = f"max(if({IS_ERROR}, {_RUN_WITH_MESSAGE}, NULL))"
    return _group_error_streaks(
        order_runs_by_table(runs_df), last_error=f"{last_failure_expr}.error_message"
    ).select(
        "first_run_id",
        "table_name",
        "error_count",
        "first_error_at",
        "last_error_at",
        "last_error",
        "recovered_at",
        seconds_between("first_error_at", "recovered_at").alias("recovery_seconds"),
    )


def find_outages(
    runs_df: DataFrame, config_df: DataFrame, min_runs: int = 3, min_tables: int = 2
) -> DataFrame:
    """Return per-source failure streaks of at least ``min_runs`` runs and ``min_tables`` tables."""
    run_count = runs_df.count()
    runs_with_source_df = with_table_columns(
        runs_df.select("table_name", "status", *RUN_ORDER),
        config_df.select("table_name", "source_name"),
        row_count=run_count,
    )
    runs_by_source = in_order(
        runs_with_source_df, ["source_name"], RUN_ORDER, run_count, costly=True
    )
    return (
        _group_error_streaks(
            runs_by_source,
            table_count=f"count(DISTINCT if({IS_ERROR}, table_name, NULL))",
        )
        .filter(f"error_count >= {min_runs} AND table_count >= {min_tables}")
        .select(
            "first_run_id",
            "source_name",
            "error_count",
            "table_count",
            "first_error_at",
            "last_error_at",
            "recovered_at",
        )
    )


def error_signature() -> Column:
    """Return the first line of the error message with case, numbers and whitespace normalized."""
    first_line = F.substring_index(F.coalesce("error_message", F.lit("")), "\n", 1)
    lowercased = F.translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(
        F.regexp_replace(F.regexp_replace(lowercased, "[0-9]+", "#"), "[ \t\r]+", " ")
    )


def group_by_error_signature(runs_df: DataFrame) -> DataFrame:
    """Aggregate failed runs by :func:`error_signature`."""
    errors_df = runs_df.filter(IS_ERROR)
    return (
        errors_df.groupBy(error_signature().alias("signature"))
        .agg(
            *to_aliased_columns(
                error_count="count(1)",
                table_count="count(DISTINCT table_name)",
                first_seen_at="min(completed_at)",
                last_seen_at="max(completed_at)",
                latest_message=f"max({_RUN_WITH_MESSAGE}).error_message",
            )
        )
        .withColumn(
            "error_share",
            F.col("error_count") / errors_df.selectExpr("count(1)").scalar(),
        )
    )


def _group_error_streaks(
    ordered_runs: OrderedRows, **extra_aggregates: str
) -> DataFrame:
    """Aggregate each error streak with the success that ends it, keyed by prior success count."""
    runs_with_streaks = ordered_runs.running(
        streak_no=count_if(IS_SUCCESS, before=True),
        follows_error=last_non_null(IS_ERROR, before=True),
    )
    aggregates = to_aliased_columns(
        first_run_id=f"min({RUN_SORT_KEY}).run_id",
        error_count=f"count_if({IS_ERROR})",
        first_error_at="min(completed_at)",
        last_error_at=f"max(if({IS_ERROR}, completed_at, NULL))",
        recovered_at=f"max(if({IS_SUCCESS}, completed_at, NULL))",
        **extra_aggregates,
    )
    streak_runs_df = runs_with_streaks.rows.filter(f"{IS_ERROR} OR follows_error")
    return streak_runs_df.groupBy(*ordered_runs.keys, "streak_no").agg(*aggregates)
