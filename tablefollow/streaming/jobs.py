"""Built-in jobs that replay a stored table through a streaming job and return the result.

Rerunning with the same ``work_dir`` resumes from the checkpoint. To process live data instead,
construct the same job and pass any streaming DataFrame to its ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from tablefollow.config.settings import VERIFIED_VOTERS
from tablefollow.config.stored import get_enabled_tables
from tablefollow.fleet.syncer import open_fleet_syncer
from tablefollow.sources.inputs import read_input
from tablefollow.streaming.fleet import FleetFollower
from tablefollow.streaming.log_lines import HourlyThroughput
from tablefollow.streaming.replay import BATCH_BYTES, replay
from tablefollow.streaming.runs import PollSchedule, SourceAlerts, StatusTracker
from tablefollow.streaming.settings import EnabledTables
from tablefollow.streaming.versions import RemovalFollower, TableFollower
from tablefollow.sync.deployment import Deployment
from tablefollow.workspace import get_job_folder


def sync_follow_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sync ``booth_voter_feed`` into a copy of ``booth_voter_dest`` and return that table."""
    folder = get_job_folder(spark, work_dir)
    settings = VERIFIED_VOTERS
    deployment = Deployment(data_dir, folder)
    destination = deployment.start_table_from(
        "booth_voter_dest", settings, "change_id bigint"
    )
    journal = deployment.control.journal(settings.table_name)
    job = TableFollower(folder, settings, destination, journal)
    replay(job, data_dir, "booth_voter_feed", batch_bytes)
    return destination.read()


def stream_removals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sync ``booth_voter_feed``, deleting destination rows that are no longer verified."""
    folder = get_job_folder(spark, work_dir)
    settings = VERIFIED_VOTERS
    deployment = Deployment(data_dir, folder)
    version_columns = ("change_id bigint", "arrived_at timestamp_ntz")
    destination = deployment.start_table_from(
        "booth_voter_dest", settings, *version_columns
    )
    journal = deployment.control.journal(settings.table_name)
    job = RemovalFollower(folder, settings, destination, journal)
    replay(job, data_dir, "booth_voter_feed", batch_bytes)
    return destination.read().drop("arrived_at")


def stream_fleet_follow(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Route ``source_rows`` into a copy of ``dest_rows`` and return each table's progress."""
    folder = get_job_folder(spark, work_dir)
    tables_df = get_enabled_tables(read_input(spark, data_dir, "sync_config"))
    job = FleetFollower(folder, tables_df, open_fleet_syncer(data_dir, folder))
    replay(job, data_dir, "source_rows", batch_bytes)
    return job.progress()


def stream_status_board(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each table's status and health from the runs in ``sync_history``."""
    job = StatusTracker(get_job_folder(spark, work_dir))
    replay(job, data_dir, "sync_history", batch_bytes)
    return job.board()


def stream_poll_backoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each table's backoff counter and next poll time from the runs in ``sync_history``."""
    job = PollSchedule(
        get_job_folder(spark, work_dir), read_input(spark, data_dir, "sync_config")
    )
    replay(job, data_dir, "sync_history", batch_bytes)
    return job.schedule.read().drop("last_run_at")


def stream_source_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit an alert for each source and ten-minute window in which most runs fail."""
    job = SourceAlerts(
        get_job_folder(spark, work_dir), read_input(spark, data_dir, "sync_config")
    )
    replay(job, data_dir, "sync_history", batch_bytes)
    return job.alerts.read()


def stream_enabled_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the list of enabled tables from the requests in ``api_requests``."""
    job = EnabledTables(
        get_job_folder(spark, work_dir), read_input(spark, data_dir, "sync_config")
    )
    replay(job, data_dir, "api_requests", batch_bytes)
    return job.enabled.read()


def stream_log_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count cycles, rows and errors per table and hour from the raw lines in ``sync_log``."""
    job = HourlyThroughput(get_job_folder(spark, work_dir))
    replay(job, data_dir, "sync_log", batch_bytes)
    return job.hours.read()
