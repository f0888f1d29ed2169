"""Prebuilt single-table sync jobs. Inputs are read-only; output is written to ``work_dir``.

Rerunning a job with the same ``work_dir`` resumes from the rows and positions stored there.
"""

import math
import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefollow.config.settings import (
    LOCAL_SOURCE,
    VERIFIED_VOTERS,
    TableSettings,
    voter_defaults,
)
from tablefollow.config.stored import get_enabled_tables
from tablefollow.operators.keyset import DEFAULT_START, Position, rows_up_to
from tablefollow.operators.merge import latest_per_key
from tablefollow.sources.inputs import read_input
from tablefollow.sources.records import records_to_df
from tablefollow.sources.table import Table
from tablefollow.sync.control import TableExistsError
from tablefollow.sync.deployment import Deployment, create_configured_deployment
from tablefollow.sync.follower import Follower
from tablefollow.workspace import get_job_folder

_CYCLE_SCHEMA = (
    "cycle_no int, rows_synced bigint, last_ts timestamp_ntz, last_id string"
)

_ITEM_KEY = ("l_orderkey", "l_linenumber")
_ITEM_VALUES = ("l_partkey", "l_suppkey", "l_quantity", "l_extendedprice")

LINE_ITEMS = TableSettings(
    table_name="lineitem",
    source_name=LOCAL_SOURCE,
    source_table="lineitem",
    dest_table="lineitem",
    columns=(*_ITEM_KEY, "l_shipdate", *_ITEM_VALUES),
    key=_ITEM_KEY,
    watermark_column="l_shipdate",
    tiebreak=_ITEM_VALUES,
    start=Position(datetime(1998, 1, 1), ("9000", "3")),
)


def sync_cycle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: TableSettings = VERIFIED_VOTERS,
) -> DataFrame:
    """Sync the next page into a copy of ``booth_voter_dest``; ``synced`` flags the rows written."""
    deployment = Deployment(data_dir, get_job_folder(spark, work_dir))
    destination = deployment.start_table_from("booth_voter_dest", settings)
    return _run_and_flag_written_rows(
        destination, settings, "synced", lambda: deployment.syncer.cycle(settings)
    )


def sync_drain(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: TableSettings = VERIFIED_VOTERS,
) -> DataFrame:
    """Sync the entire backlog into a copy of ``booth_voter_dest`` and return that table."""
    deployment = Deployment(data_dir, get_job_folder(spark, work_dir))
    destination = deployment.start_table_from("booth_voter_dest", settings)
    deployment.syncer.drain(settings)
    return destination.read()


def drain_page_by_page(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pages: int = 10
) -> DataFrame:
    """Drain the backlog in at most ``pages`` separately committed pages; return per-cycle stats."""
    deployment = Deployment(data_dir, get_job_folder(spark, work_dir))
    destination = deployment.start_table_from("booth_voter_dest", VERIFIED_VOTERS)
    position = deployment.syncer.position(VERIFIED_VOTERS)
    backlog_df = VERIFIED_VOTERS.backlog(
        read_input(spark, data_dir, "booth_voter"), position
    )
    page_size = max(VERIFIED_VOTERS.batch_size, math.ceil(backlog_df.count() / pages))
    settings = replace(VERIFIED_VOTERS, batch_size=page_size)

    before_df, cycles = destination.read(), []
    for cycle_no, rows_synced in enumerate(
        deployment.syncer.drain_by_pages(settings), start=1
    ):
        page_end = deployment.syncer.position(settings)
        cycles.append(
            dict(
                cycle_no=cycle_no,
                rows_synced=rows_synced,
                last_ts=page_end.ts,
                last_id=page_end.id,
            )
        )
    return _with_destination_growth(
        records_to_df(spark, cycles, _CYCLE_SCHEMA), before_df, destination.read()
    )


def window_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = datetime(2026, 6, 1),
    end: datetime = DEFAULT_START.ts,
) -> DataFrame:
    """Backfill a time range without advancing the position; ``backfilled`` flags written rows."""
    deployment = Deployment(data_dir, get_job_folder(spark, work_dir))
    settings = VERIFIED_VOTERS
    destination = deployment.start_table_from("booth_voter_dest", settings)
    backfill = partial(deployment.syncer.backfill, settings, start, end)
    return _run_and_flag_written_rows(destination, settings, "backfilled", backfill)


def added_column_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Sync four columns into a destination with defaults, then add and backfill two more."""
    deployment = Deployment(data_dir, get_job_folder(spark, work_dir))
    table_name = VERIFIED_VOTERS.table_name
    destination = deployment.start_table_from("booth_voter_dest", VERIFIED_VOTERS)
    with suppress(TableExistsError):
        deployment.control.create_settings(
            table_name,
            source_name=LOCAL_SOURCE,
            source_table=table_name,
            dest_table=table_name,
            columns=["id", "sir_verified", "sir_status", "updated_at"],
            filters=list(VERIFIED_VOTERS.filters),
            defaults=voter_defaults(now),
        )
    deployment.syncer.drain(deployment.stored_settings(table_name))
    deployment.syncer.add_columns(table_name, ["booth_id", "positive"])
    return destination.read()


def sync_enabled_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drain every table enabled in ``local_config`` and return each one's outcome and position."""
    deployment = create_configured_deployment(spark, data_dir, work_dir)
    deployment.syncer.drain_enabled()
    return _get_sync_outcomes(deployment)


def follow_all_tables_live(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seconds: float = math.inf,
    stopping: threading.Event | None = None,
) -> DataFrame:
    """Continuously sync the tables in ``local_config`` and return a per-table report on shutdown.

    The service stops on SIGINT or SIGTERM, when ``stopping`` is set, or after ``seconds``.
    """
    deployment = create_configured_deployment(spark, data_dir, work_dir)
    follower = Follower(deployment.syncer, whole_backlog=True, stopping=stopping)
    follower.run(seconds)
    polling_df = follower.roster.tables().selectExpr("*", "settings.poll_interval")
    totals_df = deployment.control.status().select(
        "table_name", "total_rows_synced", "status"
    )
    report_df = (
        _get_sync_outcomes(deployment)
        .join(totals_df, "table_name")
        .join(polling_df, "table_name")
    )
    return report_df.drop("settings", "last_run_at")


def typed_table_sync(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync one page of ``calendar_entries``, restart and sync the rest, preserving all values."""
    folder = get_job_folder(spark, work_dir)
    settings = TableSettings(
        table_name="calendar_entries",
        source_name=LOCAL_SOURCE,
        source_table="calendar_entries",
        dest_table="calendar_entries",
        columns=tuple(read_input(spark, data_dir, "calendar_entries").columns),
        batch_size=100,
        start=Position(datetime(2026, 7, 24, 2, 30, 0, 499_999), ("0",)),
    )
    Deployment(data_dir, folder).syncer.cycle(settings)
    restarted = Deployment(data_dir, folder)
    restarted.syncer.drain(settings)

    entries_df = _with_run_no(restarted.warehouse.table(settings.dest_table))
    venue_exprs = [
        "venue IS NOT NULL has_venue",
        "venue.hall venue_hall",
        "venue.seats venue_seats",
    ]
    flatten_exprs = {
        "venue": venue_exprs,
        "thumbnail": ["hex(thumbnail) thumbnail_hex"],
    }
    select_exprs = [
        expr for name in settings.columns for expr in flatten_exprs.get(name, [name])
    ]
    return entries_df.selectExpr(*select_exprs, "run_no")


def composite_key_sync(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load ``lineitem`` up to a three-column keyset position, then upsert the remaining rows."""
    settings = LINE_ITEMS
    key_columns = list(LINE_ITEMS.key)
    deployment = Deployment(
        data_dir, get_job_folder(spark, work_dir), tables=[settings.source_table]
    )
    destination = deployment.warehouse.table(settings.dest_table)
    if not destination.exists():
        items_df = settings.wanted_rows(
            read_input(spark, data_dir, settings.source_table)
        )
        initial_df = rows_up_to(items_df, settings.order, settings.start)
        destination.replace(
            latest_per_key(initial_df, key_columns, ["l_shipdate", *settings.tiebreak])
        )
    existing_keys_df = destination.read().selectExpr(*key_columns, "true AS was_known")
    drain = partial(deployment.syncer.drain, settings)
    synced_df = _run_and_flag_written_rows(
        destination, settings, "is_written", drain
    ).join(existing_keys_df, key_columns, "left")
    outcome_expr = (
        "if(is_written, if(was_known, 'updated', 'inserted'), 'kept') AS outcome"
    )
    return synced_df.selectExpr(*settings.columns, outcome_expr)


def _with_run_no(destination: Table) -> DataFrame:
    """Add ``run_no``, the last non-empty run to write each row. Version 1 is the empty table."""
    dest_df = destination.read()
    writes_df = dest_df.limit(0).selectExpr("id", "0 AS run_no")
    for run_no in range(1, destination.version().number):
        if (written_df := destination.added_by(run_no + 1)) is not None:
            writes_df = writes_df.union(written_df.select("id", F.lit(run_no)))
    return dest_df.join(
        writes_df.groupBy("id").agg(F.max("run_no").alias("run_no")), "id"
    )


def _with_destination_growth(
    cycles_df: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add each cycle's insert count and the cumulative destination row count.

    A new row is attributed to the first cycle that reached its ``(updated_at, id)``. There is one
    cycle per requested page plus an empty one, so the collected list and the window stay small.
    """
    page_ends = cycles_df.selectExpr(
        "collect_list(struct(last_ts AS updated_at, last_id AS id))"
    ).scalar()
    earlier_cycles = F.filter("ends", lambda end: end < F.struct("updated_at", "id"))
    insert_counts_df = (
        after.join(before, "id", "left_anti")
        .withColumn("ends", page_ends)
        .groupBy((F.size(earlier_cycles) + 1).alias("cycle_no"))
        .agg(F.count("*").alias("rows_inserted"))
    )
    cumulative_inserts = F.sum("rows_inserted").over(Window.orderBy("cycle_no"))
    return (
        cycles_df.join(insert_counts_df, "cycle_no", "left")
        .fillna({"rows_inserted": 0})
        .select("cycle_no", "rows_synced", "rows_inserted", "last_ts", "last_id")
        .withColumn("dest_row_count", cumulative_inserts + before.count())
    )


def _run_and_flag_written_rows(
    destination: Table,
    settings: TableSettings,
    flag_column: str,
    run: Callable[[], int],
) -> DataFrame:
    """Call ``run`` and return the destination with a boolean column flagging the rows it wrote."""
    written_df = destination.last_added() if run() else destination.read().limit(0)
    flags_df = written_df.select(*settings.key).withColumn(flag_column, F.lit(True))
    dest_df = destination.read()
    flagged_df = dest_df.join(flags_df, list(settings.key), "left")
    return flagged_df.select(
        *dest_df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def _get_sync_outcomes(deployment: Deployment) -> DataFrame:
    tables_df = get_enabled_tables(deployment.control.config())
    return tables_df.join(deployment.control.status(), "table_name").selectExpr(
        "table_name",
        "if(status = 'error', 'error', 'success') AS outcome",
        "if(status = 'error', 0, last_sync_rows) AS rows_synced",
        "last_ts",
        "last_id",
    )
