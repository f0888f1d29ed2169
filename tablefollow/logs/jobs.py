"""Predefined jobs that process the service's raw log lines in ``sync_log``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablefollow.config.stored import move_positions
from tablefollow.functions.times import utc_now
from tablefollow.logs import cycles, events, positions
from tablefollow.session import run_concurrently
from tablefollow.sources.database import READ_TIMEOUT_SECONDS
from tablefollow.sources.inputs import (
    get_or_create_input_copy,
    read_for_parsing,
    read_input,
)
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.sources.table import Table
from tablefollow.workspace import get_job_folder, materialize


def event_log_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export runs as JSON event lines for a logging system, then read back and parse them.

    Each export is written to its own timestamped folder under ``event_lines``.
    """
    export_root = get_job_folder(spark, work_dir) / "event_lines"
    folder = export_root.new_folder(f"{utc_now():%Y%m%dT%H%M%S}-")
    events.runs_to_json_lines(
        read_for_parsing(spark, data_dir, "sync_history")
    ).write.text(folder.path)
    return events.parse_run_lines(spark.read.text(folder.path))


def log_parse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify all lines, write events partitioned by date, and quarantine malformed lines."""
    folder = get_job_folder(spark, work_dir)
    events_table = PartitionedTable(folder / "events", "event_date")
    quarantine = Table(folder / "quarantine")
    lines_df = materialize(events.parse_lines(_log(spark, data_dir)))
    events_df = lines_df.filter("line_kind = 'event'").drop("line_kind", "raw_text")
    dated_events_df = events_df.selectExpr("*", "CAST(event_at AS date) AS event_date")
    malformed_df = lines_df.filter("line_kind = 'broken'").select("line_id", "raw_text")
    run_concurrently(
        spark,
        [
            lambda: events_table.replace(dated_events_df),
            lambda: quarantine.replace(malformed_df),
        ],
    )
    return lines_df.drop("raw_text")


def log_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sync cycles with their outcome, attempt count and duration."""
    return cycles.build_cycles(_log(spark, data_dir))


def run_records_from_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a record for each finished cycle in the log to a copy of the run history."""
    columns = ("rows_synced bigint", "duration_ms bigint", "line_id bigint")
    folder = get_job_folder(spark, work_dir) / "sync_history"
    history = get_or_create_input_copy(data_dir, "sync_history", folder, *columns)
    return cycles.restore_runs(history, _log(spark, data_dir))


def status_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each table's live status from its log events."""
    return cycles.get_live_status(_log(spark, data_dir))


def positions_from_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each table's sync position and write an updated copy of the configuration."""
    config_df = read_input(spark, data_dir, "sync_config")
    positions_df = materialize(
        positions.resolve_current_positions(_log(spark, data_dir), config_df)
    )
    Table(get_job_folder(spark, work_dir) / "sync_config").replace(
        move_positions(config_df, positions_df)
    )
    return positions_df


def position_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sync positions that moved backwards, indicating that rows are being reprocessed."""
    return positions.find_position_regressions(_log(spark, data_dir))


def stuck_tables(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    seconds: int = READ_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return tables whose current cycle has exceeded the read timeout and may need cancelling."""
    return cycles.find_stuck_tables(
        _log(spark, data_dir), now or utc_now(), timedelta(seconds=seconds)
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "sync_log")
