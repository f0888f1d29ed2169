"""Predefined jobs that plan or stage the backlogs of ``booth_voter`` and the fleet tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefollow.config.settings import VERIFIED_VOTERS, TableSettings
from tablefollow.fleet.routing import read_fleet
from tablefollow.functions.names import quote
from tablefollow.functions.times import utc_now
from tablefollow.operators.keyset import Position
from tablefollow.plans import pages
from tablefollow.sources.inputs import read_input
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.sources.table import Table
from tablefollow.workspace import get_job_folder

SUBMITTED_FORMS = replace(
    VERIFIED_VOTERS,
    columns=(
        "id",
        "booth_id",
        "form_submitted_to_blo",
        "blo_digitized",
        "sir_status",
        "file_path",
        "updated_at",
    ),
    filters=(
        "form_submitted_to_blo = 1 OR blo_digitized = 1",
        " ",
        "sir_status <> 'moved'",
    ),
)


def keyset_next_page(
    spark: SparkSession,
    data_dir: str,
    after_ts: datetime = datetime(2026, 7, 24, 2, 30),
    after_id: str = "01KT",
) -> DataFrame:
    """Return the next ordered page after a keyset position, breaking timestamp ties by ID."""
    settings = replace(
        VERIFIED_VOTERS,
        columns=("id", "booth_id", "voter_id", "sir_verified", "updated_at"),
        start=Position(after_ts, (after_id,)),
    )
    page_df = (
        _read_backlog(spark, data_dir, settings)
        .orderBy(*settings.order)
        .limit(settings.batch_size)
    )
    return page_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*settings.order))
    )


def filtered_slice_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: TableSettings = SUBMITTED_FORMS,
) -> DataFrame:
    """Export the configured columns of all matching changes, partitioned by change date."""
    export_table = PartitionedTable(
        get_job_folder(spark, work_dir) / "export", "change_date"
    )
    change_date = f"CAST({quote(settings.watermark_column)} AS date) AS change_date"
    export_table.replace(
        _read_backlog(spark, data_dir, settings).selectExpr("*", change_date)
    )
    return export_table.read()


def chunked_backlog_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Atomically stage the backlog as numbered chunks to be applied in order."""
    staging_table = Table(get_job_folder(spark, work_dir) / "chunks")
    backlog_df = _read_backlog(spark, data_dir)
    settings = VERIFIED_VOTERS
    chunks_df = pages.with_chunks(backlog_df, settings.order, settings.batch_size)
    staging_table.replace(chunks_df, rows_per_file=rows_per_file)
    return staging_table.read()


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page of the backlog with its key range."""
    backlog_df = _read_backlog(spark, data_dir)
    settings = VERIFIED_VOTERS
    return pages.plan_pages(
        backlog_df, *settings.order, settings.start, settings.batch_size
    )


def approx_split_points(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Return positions that split the backlog into roughly equal ranges for parallel copying."""
    return pages.compute_split_points(
        _read_backlog(spark, data_dir), *VERIFIED_VOTERS.order, ranges
    )


def fleet_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the backlog pages of every enabled table, using its own position and page size."""
    fleet = read_fleet(spark, data_dir)
    return pages.plan_pages_per_table(fleet.backlogs(), fleet.row_count)


def backlog_and_lag(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report the backlog size, lag and estimated catch-up time of every enabled table."""
    fleet = read_fleet(spark, data_dir)
    return pages.estimate_catch_up_times(
        fleet.tables, fleet.backlogs(), now or utc_now()
    )


def _read_backlog(
    spark: SparkSession, data_dir: str, settings: TableSettings = VERIFIED_VOTERS
) -> DataFrame:
    return settings.backlog(read_input(spark, data_dir, settings.source_table))
