"""Query the run history, apply retention and compute running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns
from tablefollow.monitoring.runs import (
    IS_ERROR,
    IS_SUCCESS,
    RUN_ORDER,
    RUN_SORT_KEY,
    order_runs_by_table,
    with_table_columns,
)
from tablefollow.operators.ordered import running_max, row_number, total

RUN_RETENTION_LIMIT = 10


def get_latest_runs(
    runs_df: DataFrame, limit: int, per: Sequence[str] = ("table_name",)
) -> DataFrame:
    """Return the latest ``limit`` runs per group, ranked by ``recency`` starting at 1.

    Spark applies the limit in each task before the shuffle, so skewed tables add no extra cost.
    """
    recency_window = Window.partitionBy(*per).orderBy(*map(F.desc, RUN_ORDER))
    ranked_df = runs_df.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.filter(f"recency <= {limit}")


def get_recent_history(
    runs_df: DataFrame, table_name: str | None = None, limit: int = RUN_RETENTION_LIMIT
) -> DataFrame:
    """Return the latest runs of one or all tables, with the ``total`` returned per table."""
    if table_name is not None:
        runs_df = runs_df.filter(F.col("table_name") == table_name)
    returned_count = F.max("recency").over(Window.partitionBy("table_name"))
    return get_latest_runs(runs_df, limit).withColumn("total", returned_count)


def apply_retention(
    runs_df: DataFrame, limit: int = RUN_RETENTION_LIMIT, row_count: int | None = None
) -> DataFrame:
    """Return the runs retained if each success prunes its table's history to ``limit`` runs.

    Errors never prune, so a failing table keeps all runs since its last success for debugging,
    plus ``limit`` more. The runs are counted unless ``row_count`` provides an estimate.
    """
    successes_by_table = runs_df.filter(IS_SUCCESS).groupBy("table_name")
    last_success_df = successes_by_table.agg(
        *to_aliased_columns(pruned_at=f"max({RUN_SORT_KEY})")
    )
    runs_with_cutoff_df = with_table_columns(
        runs_df, last_success_df, "left", row_count
    )
    # Both branches share one predicate so their joins are identical and Spark computes them once.
    is_prunable = f"coalesce({RUN_SORT_KEY} <= pruned_at, false)"
    retained_df = get_latest_runs(runs_with_cutoff_df.filter(is_prunable), limit)
    open_errors_df = runs_with_cutoff_df.filter(f"{IS_ERROR} AND NOT {is_prunable}")
    return retained_df.select(runs_df.columns).union(
        open_errors_df.select(runs_df.columns)
    )


def compute_running_totals(runs_df: DataFrame) -> DataFrame:
    """Return each table's running totals as of each run."""
    return (
        order_runs_by_table(runs_df)
        .running(
            run_no=row_number(),
            total_rows_synced=total(f"if({IS_SUCCESS}, rows_synced, 0)"),
            last_success_at=running_max(f"if({IS_SUCCESS}, completed_at, NULL)"),
        )
        .running(last_success_no=running_max(f"if({IS_SUCCESS}, run_no, 0)"))
        .rows.selectExpr(
            "run_id",
            "table_name",
            "run_no",
            "total_rows_synced",
            "run_no - last_success_no AS consecutive_errors",
            "last_success_at",
        )
    )
