"""A streaming job that syncs rows from multiple source tables."""

from pyspark.sql import DataFrame

from tablefollow.config.stored import get_enabled_tables
from tablefollow.fleet.routing import Fleet
from tablefollow.fleet.syncer import FleetSyncer
from tablefollow.functions.names import to_aliased_columns
from tablefollow.functions.times import utc_now
from tablefollow.sources.files import Folder
from tablefollow.streaming.base import StreamJob, has_batch


class FleetFollower(StreamJob):
    """Routes source rows to the destinations configured in ``tables``.

    Rows may arrive out of order, so they are filtered against the starting positions in ``tables``
    even as the stored positions advance. When several tables write the same key, the greatest
    table name wins regardless of arrival order. Within one table, the latest version wins.
    """

    def __init__(self, folder: Folder, tables: DataFrame, syncer: FleetSyncer):
        super().__init__(folder)
        self.tables = tables
        self.syncer = syncer

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch, then record it. The merge is idempotent, so a retry after a crash is safe."""
        control = self.syncer.control
        started_at = utc_now()
        control.catch_up()
        if not has_batch(control.history_table, batch_id):
            backlogs = Fleet(self.tables, batch_df).backlogs()
            result = self.syncer.publish(backlogs, ["written_by", "watermark_at"])
            self.syncer.record(
                get_enabled_tables(control.config()), result, started_at, batch_id
            )

    def compact(self) -> None:
        """Compact the destination table."""
        self.syncer.destination.compact()

    def progress(self) -> DataFrame:
        """Return each enabled table's synced row count, position and destination row count."""
        control = self.syncer.control
        dest_counts_df = (
            self.syncer.destination.read()
            .groupBy("dest_table")
            .agg(*to_aliased_columns(size="count(1)"))
        )
        return (
            get_enabled_tables(control.config())
            .join(control.status(), "table_name", "left")
            .join(dest_counts_df, "dest_table", "left")
            .selectExpr(
                "table_name",
                "dest_table",
                "coalesce(total_rows_synced, 0) AS rows_synced",
                "last_ts",
                "last_id",
                "coalesce(size, 0) AS dest_row_count",
            )
        )
