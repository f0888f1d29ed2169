"""Partitioned streaming state. Each batch reads and rewrites only the partitions it affects."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns, quote_all, struct_of
from tablefollow.operators.streaks import Streak
from tablefollow.sources.files import Folder
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.workspace import materialize

# Number of partitions for new state. Existing state keeps its original partition count.
PARTITIONS_SETTING = "spark.tablefollow.statePartitions"
PARTITIONS = 16


class KeyedState:
    """State rows hash-partitioned by key. Writes are idempotent per batch ID."""

    def __init__(self, folder: Folder, *key: str):
        self.table = PartitionedTable(folder, "part")
        self.key = key

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied to the state."""
        return self.table.notes().get("batch_id", -1) >= batch_id

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition IDs that the rows' keys hash to."""
        return [
            partition
            for (partition,) in self._with_part(rows)
            .select("part")
            .distinct()
            .collect()
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        return self.table.read(partitions).drop("part")

    def joined_by(self, rows: DataFrame, partitions: Collection[int]) -> DataFrame:
        """Union ``rows`` with the same columns from the given partitions, if any state exists."""
        return (
            rows.union(self.read(partitions).select(rows.columns))
            if self.table.exists()
            else rows
        )

    def write(
        self,
        rows: DataFrame,
        overwrite_partitions: Collection[int] | None,
        batch_id: int,
    ) -> None:
        """Write rows, overwriting the given partitions (all if None, append-only if empty)."""
        if not self.has_batch(batch_id):
            metadata = {"batch_id": batch_id, "partitions": self._partitions()}
            self.table.replace(self._with_part(rows), overwrite_partitions, metadata)

    def compact(self) -> None:
        """Compact each partition into a single folder."""
        if any(len(paths) > 1 for paths in self.table.folders().values()):
            self.table.replace(self.table.read())

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "part", F.pmod(F.hash(*quote_all(self.key)), self._partitions())
        )

    def _partitions(self) -> int:
        configured_count = self.table.folder.spark.conf.get(
            PARTITIONS_SETTING, str(PARTITIONS)
        )
        return self.table.notes().get("partitions", int(configured_count))


class StreakCounter:
    """Maintains the length of each group's current streak, even if rows arrive out of order.

    A counter is enough unless a late-arriving reset splits a streak that was already counted.
    Counted rows are therefore kept in an append-only log that is queried only in that case.
    """

    def __init__(self, folder: Folder, streak: Streak):
        self.streak = streak
        self.counters = KeyedState(folder / "counters", *streak.keys)
        self.counted = KeyedState(folder / "counted", *streak.keys)

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch and return the ``length`` for every group in the affected partitions."""
        partitions = self.counters.parts_of(batch_df)
        if not self.counters.has_batch(batch_id):
            position_expr = f"{struct_of(self.streak.order)} AS place"
            flagged_df = self.streak.marks(batch_df).selectExpr(
                *self.streak.keys, position_expr, "is_counted"
            )
            self.counted.write(
                flagged_df.filter("is_counted").drop("is_counted"), (), batch_id
            )
            self.counters.write(
                self._counters_after(flagged_df, partitions), partitions, batch_id
            )
        return self.counters.read(partitions).select(*self.streak.keys, "length")

    def compact(self) -> None:
        """Compact the counted rows appended by all previous batches."""
        self.counted.compact()

    def _counters_after(
        self, flagged_df: DataFrame, partitions: list[int]
    ) -> DataFrame:
        keys = list(self.streak.keys)
        incoming_df = flagged_df.selectExpr(
            *keys,
            "if(is_counted, NULL, place) AS reset",
            "if(is_counted, place, NULL) AS newest",
            "bigint(NULL) AS length",
        )
        stored_expr = "max(if(length IS NULL, NULL, struct(reset, newest, length)))"
        groups = materialize(
            self.counters.joined_by(incoming_df, partitions)
            .groupBy(keys)
            .agg(
                *to_aliased_columns(
                    reset="max(reset)", newest="max(newest)", stored=stored_expr
                )
            )
            .selectExpr(
                "* EXCEPT (stored)",
                "coalesce(if(reset <=> stored.reset, stored.length, 0), 0) AS carried",
                "(NOT reset <=> stored.reset AND reset < stored.newest) IS TRUE AS is_split",
            )
        )
        counted_df = flagged_df.filter("is_counted").selectExpr(
            *keys, "place", "false AS is_split"
        )
        if recount_partitions := self.counted.parts_of(groups.filter("is_split")):
            counted_df = counted_df.union(
                self.counted.read(recount_partitions).selectExpr(
                    "*", "true AS is_split"
                )
            )
        increments = (
            counted_df.join(groups, [*keys, "is_split"])
            .filter("reset IS NULL OR place > reset")
            .groupBy(keys)
            .count()
        )
        return groups.join(increments, keys, "left").selectExpr(
            *keys, "reset", "newest", "carried + coalesce(count, 0) AS length"
        )
