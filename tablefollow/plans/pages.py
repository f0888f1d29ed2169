"""Split backlogs into pages and ranges up front instead of one poll at a time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns, quote
from tablefollow.functions.times import seconds_between, time_column
from tablefollow.operators.keyset import Position
from tablefollow.operators.ordered import in_order, row_number
from tablefollow.operators.ranges import sample_range_boundaries

# At this sample size, a split point has a 1 in 10^8 chance of being off by 1% of the backlog.
SPLIT_SAMPLE_ROWS = 100_000


def with_chunks(
    backlog_df: DataFrame, order: Sequence[str], chunk_size: int
) -> DataFrame:
    """Add a consecutive ``row_no`` in keyset order and the corresponding ``chunk_no``."""
    numbered_df = in_order(backlog_df, [], order).running(row_no=row_number()).rows
    return numbered_df.selectExpr("*", f"(row_no - 1) div {chunk_size} + 1 AS chunk_no")


def plan_pages(
    backlog_df: DataFrame, watermark: str, key: str, start: Position, page_size: int
) -> DataFrame:
    """Return each page's row count, first and last positions, and the position it starts after."""
    keyset_df = backlog_df.selectExpr(
        f"{quote(watermark)} AS ts", f"{quote(key)} AS id"
    )
    row_count = keyset_df.count()
    numbered_df = (
        in_order(keyset_df, [], ["ts", "id"], row_count)
        .running(row_no=row_number())
        .rows
    )
    # Only a page's first and last rows are needed. The last is also the next page's start position.
    bounds_df = numbered_df.filter(f"row_no % {page_size} <= 1 OR row_no = {row_count}")
    starts_next_page = f"row_no % {page_size} = 0 AND row_no < {row_count}"
    is_start_sql = (
        f"explode(if({starts_next_page}, array(false, true), array(false))) AS is_start"
    )
    start_id = F.lit(start.id).cast(keyset_df.schema["id"].dataType)
    return (
        bounds_df.selectExpr("*", is_start_sql)
        .selectExpr(
            "row_no + int(is_start) AS row_no",
            "if(is_start, struct(ts, id), NULL) AS start",
            "if(is_start, NULL, struct(ts, id)) AS pair",
        )
        .groupBy(_page_no(str(page_size)))
        .agg(
            *to_aliased_columns(row_count="max(row_no) - min(row_no) + 1"),
            F.coalesce(F.max("start.ts"), time_column(start.ts)).alias("after_ts"),
            F.coalesce(F.max("start.id"), start_id).alias("after_id"),
            *_page_bounds("pair"),
        )
    )


def plan_pages_per_table(backlogs_df: DataFrame, row_count: int) -> DataFrame:
    """Plan pages for multiple tables. Input rows must include ``table_name`` and ``batch_size``."""
    order = ["watermark_at", "record_id"]
    keyset_df = backlogs_df.select("table_name", "batch_size", *order)
    return (
        in_order(keyset_df, ["table_name"], order, row_count, costly=True)
        .running(row_no=row_number())
        .rows.groupBy("table_name", _page_no("batch_size"))
        .agg(
            *to_aliased_columns(row_count="count(1)"),
            *_page_bounds("struct(watermark_at ts, record_id id)"),
        )
    )


def estimate_catch_up_times(
    tables_df: DataFrame, backlogs_df: DataFrame, now: datetime
) -> DataFrame:
    """Return each table's backlog size, lag and estimated catch-up time at one page per poll."""
    pending_df = backlogs_df.groupBy("table_name").agg(
        *to_aliased_columns(
            pending_rows="count(1)", oldest_pending_at="min(watermark_at)"
        )
    )
    page_count = "(coalesce(pending_rows, 0) + batch_size - 1) div batch_size"
    return tables_df.join(pending_df, "table_name", "left").select(
        "table_name",
        *to_aliased_columns(backlog_rows="coalesce(pending_rows, 0)"),
        "oldest_pending_at",
        F.greatest(seconds_between("oldest_pending_at", now), F.lit(0)).alias(
            "lag_seconds"
        ),
        *to_aliased_columns(
            page_count=page_count, catch_up_seconds=f"({page_count}) * poll_interval"
        ),
    )


def compute_split_points(
    backlog_df: DataFrame, watermark: str, key: str, num_ranges: int
) -> DataFrame:
    """Return split points for roughly equal backlog ranges, with exact cumulative row counts.

    Split points are quantiles of sampled (watermark, key) pairs, so they can fall inside a bulk
    update whose rows share one watermark. The backlog is scanned, but never sorted or shuffled.
    """
    keyset_df = backlog_df.selectExpr(
        f"{quote(watermark)} AS split_ts", f"{quote(key)} AS split_id"
    )
    row_count = keyset_df.count()
    bounds = sample_range_boundaries(
        keyset_df,
        [],
        keyset_df.columns,
        row_count,
        num_ranges,
        SPLIT_SAMPLE_ROWS // num_ranges + 1,
    )
    if bounds is None:
        splits_df = keyset_df.limit(0).selectExpr(
            "struct(*) AS cut", "0 AS pos", "0L AS rows_up_to"
        )
    else:
        counts_sql = ", ".join(
            f"count_if(_range_no <= {range_no})" for range_no in range(num_ranges - 1)
        )
        splits_df = (
            bounds.assign(keyset_df)
            .selectExpr(f"array({counts_sql}) AS counts")
            .selectExpr("posexplode(counts) AS (pos, rows_up_to)")
            .withColumn("cut", F.get(bounds.values(), "pos"))
        )
    return splits_df.selectExpr(
        "pos + 1 AS split_no", "cut.*", "rows_up_to", f"{row_count}L AS backlog_rows"
    )


def _page_no(page_size_sql: str) -> Column:
    return F.expr(f"(row_no - 1) div {page_size_sql} + 1 AS page_no")


def _page_bounds(position_sql: str) -> list[Column]:
    return to_aliased_columns(
        first_ts=f"min({position_sql}).ts",
        first_id=f"min({position_sql}).id",
        last_ts=f"max({position_sql}).ts",
        last_id=f"max({position_sql}).id",
    )
