"""Time-dependent jobs with ``now`` pinned to the end of the sample data.

Reports over a saved snapshot are reproducible only if the current time is fixed too.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablefollow.loads import jobs as loads
from tablefollow.logs import jobs as logs
from tablefollow.monitoring import jobs as monitoring
from tablefollow.plans import jobs as plans
from tablefollow.sync import jobs as sync

# Snapshot time of the tables and run history, and end time of the following week's feed and log.
SNAPSHOT_END = datetime(2026, 8, 10)
FEED_END = datetime(2026, 8, 17)


def due_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that were due at the snapshot time."""
    return monitoring.due_tables(spark, data_dir, now=SNAPSHOT_END)


def backlog_and_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's backlog and lag as of the snapshot time."""
    return plans.backlog_and_lag(spark, data_dir, now=SNAPSHOT_END)


def learn_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the run duration model and evaluate it on the snapshot's last week."""
    return monitoring.learn_run_duration(spark, data_dir, now=SNAPSHOT_END)


def learn_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the failure risk model and evaluate it on the snapshot's last week."""
    return monitoring.learn_failure_risk(spark, data_dir, now=SNAPSHOT_END)


def added_column_backfill(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Drain the backlog and run the column backfill as of the snapshot time."""
    return sync.added_column_backfill(spark, data_dir, now=SNAPSHOT_END, **options)


def upsert_listed_columns(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the upsert as of the end of the feed."""
    return loads.upsert_listed_columns(spark, data_dir, now=FEED_END, **options)


def stuck_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that were stuck at the end of the log."""
    return logs.stuck_tables(spark, data_dir, now=FEED_END)
