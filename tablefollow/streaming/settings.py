"""Streaming job over control requests."""

from pyspark.sql import DataFrame

from tablefollow.config import timeline
from tablefollow.operators.skew import find_hot_keys
from tablefollow.sources.files import Folder
from tablefollow.streaming.base import StreamJob
from tablefollow.streaming.state import KeyedState
from tablefollow.workspace import materialize

LISTED_SETTINGS = (
    "source_name",
    "source_table",
    "dest_table",
    "poll_interval",
    "batch_size",
)


class EnabledTables(StreamJob):
    """Maintains the list of enabled tables, starting from a stored configuration.

    A late-arriving request can change the effect of later ones, so all valid requests are stored
    and replayed in full for each table in a batch. Only affected partitions are read and rewritten.
    """

    def __init__(self, folder: Folder, config: DataFrame):
        super().__init__(folder)
        self.config = config
        self.enabled = KeyedState(folder / "enabled", "table_name")
        self._changes = KeyedState(folder / "changes", "table_name")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter to valid create, update and delete requests that have a table name."""
        steps = timeline.build_request_steps(
            timeline.filter_change_requests(stream_df), ["enabled", *LISTED_SETTINGS]
        )
        return steps.filter("is_valid AND table_name IS NOT NULL")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch and replay the request history of the affected tables."""
        if self.enabled.has_batch(batch_id):
            return
        steps = materialize(batch_df)
        columns = ["table_name", *LISTED_SETTINGS]
        self._changes.write(steps, (), batch_id)
        affected_tables = steps.select("table_name").distinct()
        changes = self._changes.read(self._changes.parts_of(steps))
        row_count = changes.count()
        replayed_df = timeline.replay_requests(
            self.config.join(affected_tables, "table_name", "left_semi"),
            find_hot_keys(changes, ["table_name"], row_count).join(
                changes, affected_tables, "request_id"
            ),
            row_count,
        )
        updated_df = timeline.get_final_settings(
            replayed_df, ["enabled", *LISTED_SETTINGS]
        ).filter("enabled")
        partitions = (
            self.enabled.parts_of(steps) if self.enabled.table.exists() else None
        )
        existing_df = (
            self.config.filter("enabled = 1")
            if partitions is None
            else self.enabled.read(partitions)
        )
        unchanged_df = existing_df.join(
            affected_tables, "table_name", "left_anti"
        ).select(columns)
        self.enabled.write(
            unchanged_df.union(updated_df.select(columns)), partitions, batch_id
        )
