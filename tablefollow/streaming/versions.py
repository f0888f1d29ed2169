"""Streaming jobs over a change feed of row versions with ``change_id`` and ``source_name``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.audit.feed import ARRIVAL_ORDER
from tablefollow.config.settings import TableSettings
from tablefollow.functions.names import to_aliased_columns, quote, quote_all, struct_of
from tablefollow.operators.keyset import is_after, position_struct
from tablefollow.operators.merge import IS_REMOVAL, latest_per_key
from tablefollow.sources.files import Folder
from tablefollow.sources.table import Table
from tablefollow.streaming.base import (
    StreamJob,
    append_once,
    replace_once,
    read_in_batch_range,
    union_with_stored,
)
from tablefollow.streaming.state import KeyedState
from tablefollow.sync.state_log import TableJournal

_TOTAL_EXPRS = {
    "rows_synced": "sum(rows_synced)",
    "rows_skipped": "sum(rows_skipped)",
    "reached": "max(reached)",
}


class TableFollower(StreamJob):
    """Upserts each key's latest version that passes the filters and is after the start position.

    The destination's ``change_id`` column identifies each row's version. Any version overwrites a
    row with a null ``change_id``, but a late-arriving version never overwrites a newer one.
    """

    def __init__(
        self,
        folder: Folder,
        settings: TableSettings,
        destination: Table,
        journal: TableJournal,
    ):
        super().__init__(folder)
        self.settings = settings
        self.destination = destination
        self.journal = journal

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter to versions eligible for syncing and select the configured columns."""
        eligible_df = stream_df.filter(_should_sync(stream_df, self.settings))
        return eligible_df.selectExpr(*quote_all(self.settings.columns), "change_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch, then record the run. Replaying it after a crash is idempotent."""
        if _is_batch_committed(self.journal, batch_id):
            return
        keys = self.settings.key
        version_order = [
            "change_id IS NOT NULL",
            quote(self.settings.watermark_column),
            "change_id",
        ]
        with self.journal.recording(batch_id=batch_id) as run:
            latest_df = latest_per_key(batch_df, keys, version_order)
            run.rows_synced = self.destination.upsert(
                latest_df, keys, version_order
            ).row_count


class RemovalFollower(StreamJob):
    """Applies versions in arrival order, deleting a key when its version fails the filters.

    The destination's ``arrived_at`` and ``change_id`` columns identify each row's version.
    Each key's latest delete is kept as a tombstone, so an earlier version delivered late cannot
    restore it. A reinserted key starts a new row and loses its destination-only column values.
    """

    def __init__(
        self,
        folder: Folder,
        settings: TableSettings,
        destination: Table,
        journal: TableJournal,
    ):
        super().__init__(folder)
        self.settings = settings
        self.destination = destination
        self.journal = journal
        self._removals = KeyedState(folder / "removals", *settings.key)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Select the configured columns and flag versions that fail the filters as deletes."""
        is_removal = (~self.settings.condition(stream_df).eqNullSafe(True)).alias(
            IS_REMOVAL
        )
        return stream_df.select(
            *quote_all(self.settings.columns), *ARRIVAL_ORDER, is_removal
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the batch's upserts and deletes atomically. Replaying a batch is idempotent."""
        if _is_batch_committed(self.journal, batch_id):
            return
        keys = list(self.settings.key)
        position_expr = struct_of(ARRIVAL_ORDER)
        with self.journal.recording(batch_id=batch_id) as run:
            changes = (
                latest_per_key(batch_df, [*keys, IS_REMOVAL], ARRIVAL_ORDER)
                .join(self._last_removals(batch_df, batch_id), keys, "left")
                .filter(f"removed_at IS NULL OR {position_expr} >= removed_at")
                .select(*quote_all(batch_df.columns))
            )
            metrics = to_aliased_columns(
                written=f"count_if(NOT {IS_REMOVAL})", removed=f"count_if({IS_REMOVAL})"
            )
            commit = self.destination.upsert(
                changes, keys, ARRIVAL_ORDER, measures=metrics
            )
            run.rows_synced, run.details = commit.measures["written"], commit.measures

    def _last_removals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        keys = quote_all(self.settings.key)
        partitions = self._removals.parts_of(batch_df)
        tombstones = batch_df.filter(IS_REMOVAL).selectExpr(
            *keys, f"{struct_of(ARRIVAL_ORDER)} AS removed_at"
        )
        grouped = self._removals.joined_by(tombstones, partitions).groupBy(*keys)
        self._removals.write(
            grouped.agg(*to_aliased_columns(removed_at="max(removed_at)")),
            partitions,
            batch_id,
        )
        return self._removals.read(partitions)


class VersionIngestion(StreamJob):
    """Ingests each eligible version exactly once and tracks totals and a position per source."""

    def __init__(self, folder: Folder, settings: TableSettings, journal: TableJournal):
        super().__init__(folder)
        self.settings = settings
        self.journal = journal
        self.landed = Table(folder / "landed")
        self._seen = Table(folder / "seen")
        self._totals = Table(folder / "totals")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Add an ``is_wanted`` column that flags the versions eligible for syncing."""
        is_eligible = F.coalesce(_should_sync(stream_df, self.settings), F.lit(False))
        return stream_df.withColumn("is_wanted", is_eligible)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate against all earlier batches, append new versions and update the totals."""
        if _is_batch_committed(self.journal, batch_id):
            return
        with self.journal.recording(batch_id=batch_id) as run:
            progress_df = self._marks(batch_df)
            if self._seen.exists():
                seen_df = read_in_batch_range(self._seen, batch_df, "change_id")
                progress_df = progress_df.join(seen_df, "change_id", "left_anti")
            new_df = append_once(self._seen, batch_id, progress_df.distinct())
            eligible_df = (
                batch_df.filter("is_wanted")
                .drop("is_wanted")
                .join(new_df, "change_id", "left_semi")
            )
            run.rows_synced = append_once(
                self.landed, batch_id, eligible_df.distinct()
            ).count()
            totals = union_with_stored(self._totals, new_df.drop("change_id")).groupBy(
                "source_name"
            )
            replace_once(
                self._totals, batch_id, totals.agg(*to_aliased_columns(**_TOTAL_EXPRS))
            )

    def totals(self) -> DataFrame:
        """Return the synced and skipped counts and the highest ingested position per source."""
        watermark, *keys = (
            f"reached.{name}" for name in quote_all(self.settings.order)
        )
        return self._totals.read().selectExpr(
            "source_name",
            "rows_synced",
            "rows_skipped",
            f"{watermark} AS last_ts",
            f"concat_ws(',', {', '.join(keys)}) AS last_id",
        )

    def _marks(self, batch_df: DataFrame) -> DataFrame:
        order_columns = self.settings.order
        start_position = position_struct(batch_df, order_columns, self.settings.start)
        position = F.when(
            F.col("is_wanted"), F.expr(struct_of(order_columns))
        ).otherwise(start_position)
        counts = to_aliased_columns(
            rows_synced="bigint(is_wanted)", rows_skipped="bigint(NOT is_wanted)"
        )
        return batch_df.select(
            "change_id", "source_name", *counts, position.alias("reached")
        )


def _should_sync(versions: DataFrame, settings: TableSettings) -> Column:
    return settings.condition(versions) & is_after(
        versions, settings.order, settings.start
    )


def _is_batch_committed(journal: TableJournal, batch_id: int) -> bool:
    last_batch_id = journal.state().batch_id
    return last_batch_id is not None and last_batch_id >= batch_id
