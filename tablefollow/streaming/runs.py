"""Streaming jobs over completed sync runs. Late-arriving runs are applied in event-time order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import floor_time
from tablefollow.monitoring import status
from tablefollow.monitoring.polling import schedule
from tablefollow.monitoring.runs import EMPTY_POLL_STREAK, ERROR_STREAK, IS_ERROR
from tablefollow.sources.files import Folder
from tablefollow.sources.table import Table
from tablefollow.streaming.base import (
    StreamJob,
    append_once,
    replace_once,
    read_in_batch_range,
)
from tablefollow.streaming.state import KeyedState, StreakCounter


class StatusTracker(StreamJob):
    """Maintains one status and health row per table."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._errors = StreakCounter(folder / "errors", ERROR_STREAK)
        self._board = KeyedState(folder / "board", "table_name")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's run summaries into the stored summaries."""
        partitions = self._board.parts_of(batch_df)
        streaks = self._errors.update(batch_df, batch_id).withColumnRenamed(
            "length", "open_errors"
        )
        summaries = self._board.joined_by(status.summarize_runs(batch_df), partitions)
        merged_df = status.merge_summaries(summaries).join(
            streaks, "table_name", "left"
        )
        status_df = status.apply_summaries(merged_df, kept=status.SUMMARY_COLUMNS)
        health_df = status_df.selectExpr("*", f"{status.IS_UNHEALTHY} AS is_unhealthy")
        self._board.write(health_df.drop("last_sync_duration_ms"), partitions, batch_id)

    def board(self) -> DataFrame:
        """Return the stored status without the summary columns retained for later batches."""
        return self._board.read().drop(*status.SUMMARY_COLUMNS)


class PollSchedule(StreamJob):
    """Maintains each table's consecutive empty poll count, poll interval and next poll time."""

    def __init__(self, folder: Folder, config: DataFrame):
        super().__init__(folder)
        self.config = config
        self.schedule = KeyedState(folder / "schedule", "table_name")
        self._empty_polls = StreakCounter(folder / "empty_polls", EMPTY_POLL_STREAK)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the next poll for every table in the partitions affected by the batch."""
        partitions = self.schedule.parts_of(batch_df)
        streaks = self._empty_polls.update(batch_df, batch_id)
        runs = batch_df.selectExpr("table_name", "completed_at AS last_run_at")
        last_runs = (
            self.schedule.joined_by(runs, partitions)
            .groupBy("table_name")
            .agg(F.max("last_run_at").alias("last_run_at"))
        )
        self.schedule.write(
            schedule(last_runs, streaks, self.config), partitions, batch_id
        )


class SourceAlerts(StreamJob):
    """Maintains an alert for each source and time window in which most runs failed.

    Only windows affected by a batch are re-evaluated. Alerts that no longer apply are dropped.
    """

    def __init__(
        self,
        folder: Folder,
        config: DataFrame,
        period_seconds: int = 600,
        min_errors: int = 3,
    ):
        super().__init__(folder)
        self.sources = config.select("table_name", "source_name")
        self.period_seconds = period_seconds
        self.min_errors = min_errors
        self.alerts = Table(folder / "alerts")
        self._counts = Table(folder / "counts")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append run and error counts per table and window, then re-evaluate those windows."""
        window_start = floor_time("completed_at", self.period_seconds).alias(
            "window_start"
        )
        counts = (
            batch_df.groupBy("table_name", window_start)
            .agg(*to_aliased_columns(runs="count(1)", errors=f"count_if({IS_ERROR})"))
            .join(self.sources, "table_name")
        )
        window_keys = ["source_name", "window_start"]
        appended_df = append_once(self._counts, batch_id, counts)
        affected_windows = appended_df.select(window_keys).distinct()
        alerts = (
            read_in_batch_range(self._counts, appended_df, "window_start")
            .join(affected_windows, window_keys, "left_semi")
            .groupBy(window_keys)
            .agg(
                *to_aliased_columns(
                    run_count="sum(runs)",
                    error_count="sum(errors)",
                    failing_tables="count(DISTINCT if(errors > 0, table_name, NULL))",
                )
            )
            .filter(f"error_count >= {self.min_errors} AND 2 * error_count > run_count")
        )
        if self.alerts.exists():
            alerts = alerts.unionByName(
                self.alerts.read().join(affected_windows, window_keys, "left_anti")
            )
        replace_once(self.alerts, batch_id, alerts)
