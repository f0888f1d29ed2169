"""Consolidate the same table from several source databases into one destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefollow.audit.feed import get_current_rows
from tablefollow.config.settings import TableSettings
from tablefollow.functions.names import to_aliased_columns, quote, quote_all, struct_of
from tablefollow.functions.times import time_column, utc_now
from tablefollow.operators.keyset import position_struct
from tablefollow.operators.merge import WRITE_NO
from tablefollow.operators.skew import find_hot_keys
from tablefollow.sources.table import Table


def consolidate_sources(
    feed: DataFrame, settings: TableSettings, destination: Table, runs: Table
) -> None:
    """Upsert every source's backlog, and append one run record per source with its new checkpoint.

    If several sources have the same key, the source whose name sorts last wins. The destination
    records that source as ``written_by``, and the number of sources with the key as
    ``writer_count``.
    """
    started_at = utc_now()
    position_sql = struct_of(settings.order)
    start_position = position_struct(feed, settings.order, settings.start)
    checkpoints = feed.limit(0).select("source_name", start_position.alias("position"))
    if runs.exists():
        # Every run records all sources seen so far, so the latest run has every checkpoint.
        checkpoints = runs.last_added().select(checkpoints.columns)

    backlogs = (
        find_hot_keys(feed, ["source_name"])
        .join(get_current_rows(feed, settings), checkpoints, "change_id", "left")
        .filter(settings.condition(feed))
        .filter(f"{quote(settings.watermark_column)} IS NOT NULL")
        .filter(F.expr(position_sql) > F.coalesce("position", start_position))
        .selectExpr(*quote_all(settings.columns), "source_name AS written_by")
        .withColumn(
            "writer_count",
            F.count("*").over(Window.partitionBy(*quote_all(settings.key))),
        )
    )
    upserted = destination.upsert(
        backlogs, settings.key, [WRITE_NO, "written_by"]
    ).rows()

    source_stats = upserted.groupBy(F.col("written_by").alias("source_name")).agg(
        *to_aliased_columns(copied="count(1)", reached=f"max({position_sql})")
    )
    runs.append(
        feed.select("source_name")
        .distinct()
        .join(checkpoints, "source_name", "full")
        .join(source_stats, "source_name", "left")
        .select(
            "source_name",
            *to_aliased_columns(status="'success'", rows_synced="coalesce(copied, 0)"),
            F.coalesce("reached", "position", start_position).alias("position"),
            time_column(started_at).alias("started_at"),
            time_column(utc_now()).alias("completed_at"),
        )
    )
