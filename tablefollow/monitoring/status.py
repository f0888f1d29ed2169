"""Current sync status and health of each table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import EPOCH, micros_between
from tablefollow.monitoring.history import get_latest_runs
from tablefollow.monitoring.runs import (
    ERROR_STREAK,
    IS_ERROR,
    IS_SUCCESS,
    RUN_ORDER,
    find_hot_tables,
)
from tablefollow.operators.ordered import in_order, row_number
from tablefollow.sources.records import create_empty_df

STATUS_SCHEMA = """
    table_name string, status string, last_sync_at timestamp_ntz, last_sync_duration_ms bigint,
    last_sync_rows bigint, last_error string, last_error_at timestamp_ntz,
    consecutive_errors bigint, total_rows_synced bigint"""

# Number of consecutive errors that marks a table as unhealthy, even while it is retrying.
UNHEALTHY_ERROR_THRESHOLD = 3

SUMMARY_COLUMNS = ("earliest", "newest", "success", "failure", "added_rows")

IS_UNHEALTHY = (
    f"(status = 'error' OR consecutive_errors >= {UNHEALTHY_ERROR_THRESHOLD}) IS TRUE"
)
_OVERALL_HEALTH_EXPR = "if(unhealthy = 0, 'ok', 'degraded') AS overall"


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Convert each run to a single-run summary; see :func:`merge_summaries`."""
    rows_expr = "CAST(coalesce(rows_synced, 0) AS bigint)"
    duration_expr = f"CAST(if({rows_expr} = 0, 0, coalesce(duration_ms, 0)) AS bigint)"
    sort_fields = "completed_at AS at, run_id AS seq"
    return runs.selectExpr(
        "table_name",
        f"struct({sort_fields}, started_at) AS earliest",
        f"struct({sort_fields}, if({IS_SUCCESS}, 'idle', 'error') AS status) AS newest",
        f"if({IS_SUCCESS}, struct({sort_fields}, {rows_expr} AS rows, {duration_expr} AS ms), NULL) AS success",
        f"if({IS_ERROR}, struct({sort_fields}, error_message AS message), NULL) AS failure",
        f"if({IS_SUCCESS}, {rows_expr}, 0) AS added_rows",
    )


def summarize_status(status: DataFrame) -> DataFrame:
    """Convert status rows built from an empty state to summaries for :func:`apply_summaries`."""
    success_expr = "struct(last_sync_at AS at, last_sync_rows AS rows, last_sync_duration_ms AS ms)"
    return status.selectExpr(
        "table_name",
        "struct(last_sync_at AS started_at) AS earliest",
        "struct(status) AS newest",
        f"if(last_sync_rows IS NULL, NULL, {success_expr}) AS success",
        "struct(last_error_at AS at, last_error AS message) AS failure",
        "total_rows_synced AS added_rows",
        "consecutive_errors AS open_errors",
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries per table: first and latest event, last success, last failure, row total.

    The merge is associative and commutative, so tasks can partially aggregate before the shuffle
    and a stream can merge each batch into its stored state.
    """
    aggregates = to_aliased_columns(
        earliest="min(earliest)",
        newest="max(newest)",
        success="max(success)",
        failure="max(failure)",
        added_rows="sum(added_rows)",
    )
    return summaries.groupBy("table_name").agg(*aggregates)


def apply_summaries(
    summaries: DataFrame, stored: DataFrame | None = None, kept: Sequence[str] = ()
) -> DataFrame:
    """Apply each table's summary to its ``stored`` status and return the updated status.

    The summaries must include ``open_errors``, the number of errors since the last success.
    Summary columns listed in ``kept`` are passed through.
    """
    if stored is None:
        stored = create_empty_df(
            summaries.sparkSession, StructType.fromDDL(STATUS_SCHEMA)
        )
    prior_errors_expr = "if(success IS NULL, coalesce(consecutive_errors, 0), 0)"
    joined = stored.withColumn("is_stored", F.lit(True)).join(
        summaries, "table_name", "full"
    )
    return joined.selectExpr(
        "table_name",
        "coalesce(newest.status, status) AS status",
        "coalesce(success.at, if(is_stored, last_sync_at, earliest.started_at)) AS last_sync_at",
        "coalesce(success.ms, last_sync_duration_ms) AS last_sync_duration_ms",
        "coalesce(success.rows, last_sync_rows) AS last_sync_rows",
        "if(open_errors > 0, failure.message, if(success IS NULL, last_error, NULL)) AS last_error",
        "coalesce(failure.at, last_error_at) AS last_error_at",
        f"{prior_errors_expr} + coalesce(open_errors, 0) AS consecutive_errors",
        "coalesce(total_rows_synced, 0) + coalesce(added_rows, 0) AS total_rows_synced",
        *kept,
    )


def with_open_errors(summaries: DataFrame, error_streaks: DataFrame) -> DataFrame:
    """Add ``open_errors``, each table's current error streak length, to merged summaries."""
    return summaries.join(
        ERROR_STREAK.lengths(error_streaks, "open_errors"), "table_name", "left"
    )


def apply_runs(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Update a status table with completed runs."""
    streaks = ERROR_STREAK.open_marks(ERROR_STREAK.marks(runs), find_hot_tables(runs))
    return apply_summaries(
        with_open_errors(merge_summaries(summarize_runs(runs)), streaks), stored
    )


def apply_single_runs(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Like :func:`apply_runs`, but assumes at most one run per table and skips aggregation."""
    summaries = summarize_runs(runs).selectExpr(
        "*", "bigint(failure IS NOT NULL) AS open_errors"
    )
    return apply_summaries(summaries, stored)


def compute_health(status: DataFrame) -> DataFrame:
    """Compute each table's health, ranked by latest sync, with overall totals on every row."""
    table_health = status.selectExpr(
        "table_name",
        "status",
        "last_sync_at",
        "last_error",
        "CAST(coalesce(consecutive_errors, 0) AS bigint) AS consecutive_errors",
        f"{IS_UNHEALTHY} AS is_unhealthy",
        "last_sync_at IS NULL AS never_synced",
    ).withColumn("age", micros_between("last_sync_at", EPOCH))
    totals = table_health.selectExpr(
        "struct(count(1) total_tables, count_if(is_unhealthy) unhealthy)"
    )
    return (
        in_order(table_health, [], ["never_synced", "age", "table_name"])
        .running(list_no=row_number())
        .rows.withColumn("totals", totals.scalar())
        .select("*", "totals.*")
        .selectExpr(
            "table_name",
            "list_no",
            "status",
            "last_sync_at",
            "last_error",
            "consecutive_errors",
            "is_unhealthy",
            "total_tables",
            "total_tables - unhealthy AS healthy",
            "unhealthy",
            _OVERALL_HEALTH_EXPR,
        )
    )


def compute_daily_health(runs: DataFrame) -> DataFrame:
    """Compute overall end-of-day health for days with runs. Idle tables keep their prior state.

    Only a table's last three runs of each day are needed, so every window holds a few rows per
    calendar day. Daily totals are the cumulative sum of the per-table state deltas.
    """
    dated_runs = runs.selectExpr("*", "CAST(completed_at AS date) AS run_date")
    table_window = Window.partitionBy("table_name").orderBy(*RUN_ORDER)
    error_flag = F.expr(f"int({IS_ERROR})")
    recent_errors = F.sum(error_flag).over(
        table_window.rowsBetween(1 - UNHEALTHY_ERROR_THRESHOLD, 0)
    )
    state_cols = {
        "total_tables": F.lit(1),
        "unhealthy": error_flag,
        "long_streaks": (recent_errors == UNHEALTHY_ERROR_THRESHOLD).cast("int"),
    }
    deltas = (
        get_latest_runs(
            dated_runs, UNHEALTHY_ERROR_THRESHOLD, per=("table_name", "run_date")
        )
        .withColumns(state_cols)
        .filter("recency = 1")
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(table_window)
                for name in state_cols
            }
        )
    )
    return (
        deltas.groupBy("run_date")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .withColumns(
            {name: F.sum(name).over(Window.orderBy("run_date")) for name in state_cols}
        )
        .selectExpr(
            "run_date",
            "total_tables",
            "total_tables - unhealthy AS healthy",
            "unhealthy",
            "long_streaks",
            _OVERALL_HEALTH_EXPR,
        )
    )
