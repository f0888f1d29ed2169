"""A streaming job that aggregates the service's raw log lines."""

from pyspark.sql import DataFrame

from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import floor_time
from tablefollow.logs.events import parse_events
from tablefollow.sources.files import Folder
from tablefollow.sources.table import Table
from tablefollow.streaming.base import (
    StreamJob,
    append_once,
    has_batch,
    read_in_batch_range,
)

_HOURLY_KEY = ["table_name", "hour_start"]
_COUNT_EXPRS = {
    "cycles_started": "bigint(event_name = 'sync_start')",
    "data_cycles": "bigint(event_name = 'sync_complete')",
    "empty_cycles": "bigint(event_name = 'no_data')",
    "failed_cycles": "bigint(event_name = 'sync_error')",
    "rows_synced": "coalesce(if(event_name = 'sync_complete', try_cast(row_count AS int), 0), 0L)",
}


class HourlyThroughput(StreamJob):
    """Maintains counts of cycles, rows and errors per table and hour, skipping unrelated log lines.

    There is no event-time watermark, so arbitrarily late lines are still counted and deduplicated.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.hours = Table(folder / "hours")
        self._events = Table(folder / "events")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate and store the batch's events, then add them to the hourly counts."""
        if has_batch(self.hours, batch_id):
            return
        events_df = parse_events(batch_df, ["row_count"]).select(
            "line_id",
            "table_name",
            floor_time("event_at", 3600).alias("hour_start"),
            *to_aliased_columns(**_COUNT_EXPRS),
        )
        if self._events.exists():
            existing_events_df = read_in_batch_range(self._events, batch_df, "line_id")
            events_df = events_df.join(existing_events_df, "line_id", "left_anti")
        counts_df = append_once(self._events, batch_id, events_df.distinct()).drop(
            "line_id"
        )
        if self.hours.exists():
            existing_counts_df = read_in_batch_range(
                self.hours, counts_df, "hour_start"
            )
            counts_df = counts_df.unionByName(
                existing_counts_df.join(counts_df, _HOURLY_KEY, "left_semi")
            )
        hourly_df = counts_df.groupBy(_HOURLY_KEY).agg(
            *to_aliased_columns(**{name: f"sum({name})" for name in _COUNT_EXPRS})
        )
        self.hours.upsert(hourly_df, _HOURLY_KEY, notes={"batch_id": batch_id})
