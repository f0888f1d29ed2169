"""Multi-step operational procedures, each run against a fresh deployment.

Each demonstrates a task with the library and reports the stored state after every step, so the
task can be tested on real data before it is run in production.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefollow.config.settings import LOCAL_SOURCE, VERIFIED_VOTERS
from tablefollow.operators.keyset import is_after
from tablefollow.session import run_concurrently
from tablefollow.sources.inputs import input_location, read_input
from tablefollow.sync.control import ControlStore, UnknownTableError
from tablefollow.sync.deployment import Deployment, ProgressReport
from tablefollow.sync.follower import Follower
from tablefollow.workspace import get_job_folder

logger = logging.getLogger(__name__)

MAX_BATCH_SIZE = 2**31 - 1

_VOTERS_TABLE = VERIFIED_VOTERS.table_name
_CALENDAR_TABLE = "calendar_entries"


def service_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run startup twice on two empty destinations and an existing one, and return their settings.

    Startup creates missing control tables and seeds the default table only if none is configured.
    """
    folder = get_job_folder(spark)
    control_tables = ("sync_config", "sync_status", "sync_history")
    existing_locations = {
        name: input_location(spark, data_dir, name) for name in control_tables
    }
    ControlStore(folder / "existing").create_tables(**existing_locations)

    modes = {
        "fresh_local": "local",
        "fresh_prod": "production",
        "existing": "production",
    }
    for _ in range(2):
        tasks = (
            partial(ControlStore(folder / name).start, mode)
            for name, mode in modes.items()
        )
        run_concurrently(spark, tasks)

    configs = {name: ControlStore(folder / name).config() for name in modes}
    config_dfs = [
        df.withColumn("destination", F.lit(name)) for name, df in configs.items()
    ]
    return reduce(DataFrame.union, config_dfs).selectExpr(
        "destination",
        "table_name",
        "source_name",
        "source_table",
        "dest_table",
        "enabled",
        "poll_interval",
        "batch_size",
        "watermark_column",
        "primary_key",
        "timezone_offset",
        "last_synced_at",
        "columns_json",
        "filters_json",
    )


def sync_cancel_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll two tables, cancel one while the other catches up, then resume it where it stopped."""
    deployment = Deployment(data_dir, get_job_folder(spark))
    report = ProgressReport()
    deployment.control.start("local")
    _configure_whole_table(deployment, _CALENDAR_TABLE)
    table_settings = [
        deployment.stored_settings(name) for name in (_VOTERS_TABLE, _CALENDAR_TABLE)
    ]
    snapshot_dfs = []

    def poll_once(follower: Follower) -> None:
        follower.run(seconds=0)
        snapshot_dfs.append(
            follower.roster.tables().withColumn("stage", F.lit(len(snapshot_dfs) + 1))
        )
        for settings in table_settings:
            report.note(deployment, settings)

    poll_once(Follower(deployment.syncer))
    backlog_follower = Follower(deployment.syncer, whole_backlog=True)
    for _ in range(2):
        try:
            backlog_follower.roster.cancel(_VOTERS_TABLE)
        except UnknownTableError as error:
            logger.info("the repeated cancel was refused: %s", error)
    poll_once(backlog_follower)
    backlog_follower.roster.resume(_VOTERS_TABLE)
    poll_once(backlog_follower)
    stages_df = report.rows().selectExpr(
        "*", f"int((step_no - 1) div {len(table_settings)} + 1) AS stage"
    )
    return stages_df.join(
        reduce(DataFrame.union, snapshot_dfs), ["stage", "table_name"]
    ).select(
        "stage",
        "table_name",
        "is_followed",
        "status",
        "total_rows_synced",
        "dest_row_count",
        "last_ts",
        "last_id",
    )


def sync_live_config_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relax a table's filter, then disable and re-enable it between polls; tag rows by poll.

    Config changes never move the position, so rows skipped by an earlier filter are not backfilled.
    """
    deployment = Deployment(data_dir, get_job_folder(spark))
    deployment.control.start("local")
    settings = deployment.stored_settings(_VOTERS_TABLE)
    follower = Follower(deployment.syncer)
    changes = (
        {"filters": ["sir_verified = 1 OR positive = 1"], "batch_size": 1000},
        {"enabled": False},
        {"enabled": True, "filters": [], "batch_size": MAX_BATCH_SIZE},
    )
    start_positions = [settings.start]
    follower.poll(_VOTERS_TABLE)
    for change in changes:
        deployment.control.update_settings(_VOTERS_TABLE, **change)
        start_positions.append(deployment.syncer.position(settings))
        follower.poll(_VOTERS_TABLE)

    dest_df = deployment.warehouse.table(settings.dest_table).read()
    poll_no = sum(
        is_after(dest_df, settings.order, start).cast("int")
        for start in start_positions
    )
    return dest_df.select(
        "id",
        "booth_id",
        "sir_verified",
        "positive",
        "updated_at",
        poll_no.alias("poll_no"),
    )


def sync_recreate_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a resync without the filter by deleting and re-creating the table's settings.

    The position is reset, while the destination, status and history are preserved.
    """
    deployment = Deployment(data_dir, get_job_folder(spark))
    report = ProgressReport()
    deployment.start_table_from("booth_voter_dest", VERIFIED_VOTERS)
    deployment.control.start("local")

    def drain_and_report() -> None:
        settings = deployment.stored_settings(_VOTERS_TABLE)
        deployment.syncer.drain(settings)
        report.note(deployment, settings)

    drain_and_report()
    deployment.control.delete_settings(_VOTERS_TABLE)
    _configure_whole_table(deployment, _VOTERS_TABLE)
    drain_and_report()
    drain_and_report()
    return report.rows_against(
        read_input(spark, data_dir, _VOTERS_TABLE), VERIFIED_VOTERS
    ).selectExpr(
        "step_no AS run_no",
        "rows_synced",
        "total_rows_synced",
        "last_ts",
        "last_id",
        "dest_row_count",
        "rows_in_step",
    )


def _configure_whole_table(deployment: Deployment, name: str) -> None:
    columns = read_input(deployment.control.spark, deployment.data_dir, name).columns
    deployment.control.create_settings(
        name,
        source_name=LOCAL_SOURCE,
        source_table=name,
        dest_table=name,
        columns=columns,
    )
