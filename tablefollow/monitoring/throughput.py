"""Throughput and duration metrics for sync runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.config.rules import usable_column
from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.quantiles import duration_quantiles
from tablefollow.monitoring.runs import (
    HAS_SYNCED_ROWS,
    IS_EMPTY_POLL,
    IS_ERROR,
    with_table_columns,
)


def filter_timed_runs(runs: DataFrame) -> DataFrame:
    """Keep runs usable for throughput metrics: those that synced rows and have a duration."""
    return runs.filter(f"{HAS_SYNCED_ROWS} AND duration_ms IS NOT NULL")


def compute_daily_load(runs: DataFrame, config: DataFrame) -> DataFrame:
    """Aggregate runs, errors, empty polls, full pages and throughput by source and day.

    Runs of tables missing from ``config`` are grouped under a null source.
    """
    settings = config.select("table_name", "source_name", "batch_size")
    total_rows_expr = f"sum(if({HAS_SYNCED_ROWS}, rows_synced, 0))"
    total_ms_expr = f"sum(if({HAS_SYNCED_ROWS}, duration_ms, 0))"
    return (
        with_table_columns(runs, settings, "left")
        .withColumn("batch_size", usable_column("batch_size"))
        .groupBy("source_name", F.expr("CAST(completed_at AS date) AS run_date"))
        .agg(
            *to_aliased_columns(
                run_count="count(1)",
                table_count="count(DISTINCT table_name)",
                error_runs=f"count_if({IS_ERROR})",
                empty_polls=f"count_if({IS_EMPTY_POLL})",
                full_pages=f"count_if({HAS_SYNCED_ROWS} AND rows_synced >= batch_size)",
                rows_synced=total_rows_expr,
                rows_per_second=f"try_divide(1000D * {total_rows_expr}, greatest({total_ms_expr}, 0))",
            )
        )
    )


def estimate_duration_percentiles(
    runs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each table's run duration percentiles using mergeable sketches."""
    quantile_cols = duration_quantiles("duration_ms", rank_error)
    return (
        filter_timed_runs(runs)
        .groupBy("table_name")
        .agg(*to_aliased_columns(run_count="count(1)"), *quantile_cols)
    )
