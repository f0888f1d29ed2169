"""Predefined reports over ``sync_history``, ``sync_status`` and ``sync_config``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablefollow.functions.times import utc_now
from tablefollow.monitoring import (
    forecasts,
    history,
    incidents,
    polling,
    status,
    throughput,
)
from tablefollow.sources.inputs import read_input
from tablefollow.sources.table import Table
from tablefollow.workspace import get_job_folder

# Holdout period: forecasts are evaluated on the most recent runs and trained on earlier ones.
TEST_PERIOD = timedelta(weeks=1)


def status_from_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all completed runs to the stored status and write the result."""
    table = Table(get_job_folder(spark, work_dir) / "sync_status")
    stored_status = read_input(spark, data_dir, "sync_status")
    table.replace(status.apply_runs(stored_status, _runs(spark, data_dir)))
    return table.read()


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's status, ranked by latest sync, with healthy and unhealthy totals."""
    return status.compute_health(read_input(spark, data_dir, "sync_status"))


def health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall health at the end of each day."""
    return status.compute_daily_health(_runs(spark, data_dir))


def history_latest_runs(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> DataFrame:
    """Return the ten latest runs per table, optionally filtered to ``table_name``."""
    return history.get_recent_history(_runs(spark, data_dir), table_name)


def history_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the history pruned to ten runs per table, keeping all runs since the last success."""
    table = Table(get_job_folder(spark, work_dir) / "sync_history")
    table.replace(history.apply_retention(_runs(spark, data_dir)))
    return table.read()


def run_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's cumulative row count, error streak and last success as of each run."""
    return history.compute_running_totals(_runs(spark, data_dir))


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adaptive polling interval after each run."""
    return polling.compute_poll_intervals(*_read_runs_and_config(spark, data_dir))


def due_tables(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report whether each enabled table is due for a poll at the given time."""
    return polling.compute_due_status(
        *_read_runs_and_config(spark, data_dir), now or utc_now()
    )


def poll_schedule_gaps(
    spark: SparkSession, data_dir: str, seconds: int = 300
) -> DataFrame:
    """Return runs that started more than ``seconds`` after their scheduled time."""
    return polling.find_overdue_runs(
        *_read_runs_and_config(spark, data_dir), timedelta(seconds=seconds)
    )


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of failed runs per table, with its length and time to recovery."""
    return incidents.find_failure_episodes(_runs(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by error message pattern to show which errors have the most impact."""
    return incidents.group_by_error_signature(_runs(spark, data_dir))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which every run against a source database failed."""
    return incidents.find_outages(*_read_runs_and_config(spark, data_dir))


def source_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load per source: runs, errors, empty polls, full pages and throughput."""
    return throughput.compute_daily_load(*_read_runs_and_config(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate run duration percentiles for each table."""
    return throughput.estimate_duration_percentiles(_runs(spark, data_dir))


def learn_run_duration(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Fit the fixed and per-row cost of a sync cycle for each source, to help tune page sizes."""
    return forecasts.fit_cycle_costs(
        *_read_runs_and_config(spark, data_dir), _get_test_start(now)
    )


def learn_failure_risk(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each held-out run."""
    return forecasts.predict_failure_risks(_runs(spark, data_dir), _get_test_start(now))


def _get_test_start(now: datetime | None) -> datetime:
    return (now or utc_now()) - TEST_PERIOD


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sync_history")


def _read_runs_and_config(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _runs(spark, data_dir), read_input(spark, data_dir, "sync_config")
