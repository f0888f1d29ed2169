"""Base class and helpers for checkpointed streaming jobs with exactly-once micro-batch writes.

These jobs accept arbitrarily late data, so Spark's state store could never evict anything. Their
state is kept in Parquet tables instead, which need no executor memory and can be queried.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefollow.sources.files import Folder
from tablefollow.sources.table import Table
from tablefollow.workspace import removing_intermediates


class StreamJob(ABC):
    """A streaming job whose sink tables and checkpoint are stored together in ``folder``.

    After a restart Spark may redeliver the last batch with the same ID. Each table therefore
    commits the batch ID with its rows, and :func:`has_batch` detects which writes are already done.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the sink tables with one micro-batch of the transformed stream."""

    def compact(self) -> None:
        """Compact the folders that previous batches added to the job's tables."""
        for attribute in vars(self).values():
            if hasattr(type(attribute), "compact"):
                attribute.compact()

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as ``"30 seconds"``. Without it, the query processes
        the available data and stops. Long-running streams should set ``compact_every``, the number
        of batches between calls to :meth:`compact`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with removing_intermediates():
                self.write_batch(batch_df, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.version().notes.get("batch_id", -1) >= batch_id


def replace_once(table: Table, batch_id: int, df: DataFrame) -> DataFrame:
    """Overwrite the table unless the batch is already committed, and return the table's rows."""
    if not has_batch(table, batch_id):
        table.replace(df, notes={"batch_id": batch_id})
    return table.read()


def append_once(table: Table, batch_id: int, df: DataFrame) -> DataFrame:
    """Append a batch idempotently and read back only that batch's rows."""
    if not has_batch(table, batch_id):
        table.append(
            df, notes={"batch_id": batch_id, "added_in": table.version().number + 1}
        )
    return table.added_by(table.version().notes["added_in"])


def union_with_stored(table: Table, df: DataFrame) -> DataFrame:
    """Union ``df`` with the matching columns of the table, if the table exists."""
    return df.unionByName(table.read().select(df.columns)) if table.exists() else df


def read_in_batch_range(table: Table, batch_df: DataFrame, column: str) -> DataFrame:
    """Read the table rows whose ``column`` is between the batch's minimum and maximum.

    If the column increases over time, Parquet min/max statistics let the scan skip old batches.
    """
    min_value, max_value = batch_df.selectExpr(
        f"string(min({column}))", f"string(max({column}))"
    ).first()
    bounds = [
        F.lit(value).cast(batch_df.schema[column].dataType)
        for value in (min_value, max_value)
    ]
    return table.read().filter(F.col(column).between(*bounds))
