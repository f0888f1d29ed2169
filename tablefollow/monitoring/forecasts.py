"""Simple models of run duration and failure, fitted by aggregation and evaluated on later runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.config.rules import DEFAULTS
from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import time_column
from tablefollow.monitoring.incidents import error_signature
from tablefollow.monitoring.runs import (
    IS_ERROR,
    IS_SUCCESS,
    find_hot_tables,
    order_runs_by_table,
)
from tablefollow.monitoring.throughput import filter_timed_runs
from tablefollow.operators.ordered import last_non_null
from tablefollow.workspace import materialize

# Bucket counts for the features computed before each run: the table's error streak length and the
# streak's last error signature. Signatures are hashed so model size is independent of the messages.
STREAK_CLASSES = 6
FAULT_CLASSES = 32

# Smoothing weight: each rate is shrunk towards its parent group's rate with this pseudo-count.
PRIOR_RUNS = 30


def fit_cycle_costs(
    runs_df: DataFrame, config_df: DataFrame, test_start: datetime
) -> DataFrame:
    """Fit a linear regression of duration on row count per source, with its MAE on later runs."""
    sources_df = config_df.select("table_name", "source_name")
    hot_tables = find_hot_tables(runs_df)
    timed_runs_df = filter_timed_runs(runs_df).withColumn(
        "is_test", F.col("completed_at") >= time_column(test_start)
    )
    train_rows_expr = "if(is_test, NULL, rows_synced)"
    can_fit = f"min({train_rows_expr}) < max({train_rows_expr})"
    aggregates = to_aliased_columns(
        train_runs="count_if(NOT is_test)",
        test_runs="count_if(is_test)",
        base_ms=f"if({can_fit}, regr_intercept(duration_ms, {train_rows_expr}), NULL)",
        ms_per_row=f"if({can_fit}, regr_slope(duration_ms, {train_rows_expr}), NULL)",
    )
    models_df = (
        hot_tables.join(timed_runs_df, sources_df, "run_id")
        .groupBy("source_name")
        .agg(*aggregates)
    )
    # Join runs to their model by table, since source is a low-cardinality join key.
    test_mae_df = (
        hot_tables.join(
            timed_runs_df.filter("is_test"),
            sources_df.join(models_df, "source_name"),
            "run_id",
        )
        .groupBy("source_name")
        .agg(
            *to_aliased_columns(
                test_mae_ms="avg(abs(base_ms + ms_per_row * rows_synced - duration_ms))"
            )
        )
    )
    page_ms_expr = f"base_ms + ms_per_row * {DEFAULTS['batch_size']} AS page_ms"
    return models_df.selectExpr("*", page_ms_expr).join(
        test_mae_df, "source_name", "left"
    )


def predict_failure_risks(runs_df: DataFrame, test_start: datetime) -> DataFrame:
    """Predict the failure probability of each run from ``test_start`` onwards.

    Features use only the table's earlier runs. The prediction is the error rate of training runs
    with the same features. Rare feature combinations are smoothed towards the rate for their
    streak length, and rare streak lengths towards the overall rate.
    """
    error_bucket = F.when(
        F.expr(IS_ERROR), F.pmod(F.hash(error_signature()), FAULT_CLASSES)
    ).otherwise(0)
    runs_with_streaks = order_runs_by_table(
        runs_df.withColumn("fault", error_bucket)
    ).streak(
        "streak",
        IS_ERROR,
        IS_SUCCESS,
        before=True,
        last_fault=last_non_null("fault", before=True),
    )
    features_df = materialize(
        runs_with_streaks.rows.select(
            "run_id",
            "table_name",
            (F.col("completed_at") >= time_column(test_start)).alias("is_test"),
            *to_aliased_columns(
                is_error=IS_ERROR,
                streak_class=f"int(least(streak, {STREAK_CLASSES - 1}))",
                fault_class="coalesce(last_fault, 0)",
            ),
        )
    )
    risk = _fit_error_rates(features_df.filter("NOT is_test")).alias("risk")
    return features_df.filter("is_test").select(
        "run_id", "table_name", "is_error", risk
    )


def _fit_error_rates(train_df: DataFrame) -> Column:
    """Build a smoothed error rate lookup, collecting at most one row per feature combination."""
    aggregates = to_aliased_columns(errors="count_if(is_error)", runs="count(1)")
    group_counts = (
        train_df.groupBy("streak_class", "fault_class").agg(*aggregates).collect()
    )

    def estimate_rate(prior: float, **features: int) -> float:
        matches = [
            row for row in group_counts if all(row[k] == v for k, v in features.items())
        ]
        error_count = sum(row.errors for row in matches)
        run_count = sum(row.runs for row in matches)
        return (error_count + PRIOR_RUNS * prior) / (run_count + PRIOR_RUNS)

    overall_rate = estimate_rate(0.5)
    rates = [
        estimate_rate(
            estimate_rate(overall_rate, streak_class=streak),
            streak_class=streak,
            fault_class=fault,
        )
        for streak in range(STREAK_CLASSES)
        for fault in range(FAULT_CLASSES)
    ]
    rate_literals = ", ".join(f"{rate!r}D" for rate in rates)
    return F.expr(
        f"array({rate_literals})[streak_class * {FAULT_CLASSES} + fault_class]"
    )
