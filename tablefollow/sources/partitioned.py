"""Parquet tables partitioned by one column, with atomic overwrite of individual partitions."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablefollow.operators.merge import upsert
from tablefollow.sources.files import Folder
from tablefollow.sources.journal import Journal
from tablefollow.sources.records import create_empty_df

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValues = Collection[date | int | None]


class PartitionedTable:
    """A table that writes partitions to new folders and commits them in a single journal entry.

    Spark's dynamic partition overwrite would replace them one at a time, and would leave a stale
    partition behind when its last row moves to another. ``column`` must hold dates or integers.
    """

    def __init__(self, folder: Folder, column: str):
        self.folder = folder
        self.column = column
        self._journal = Journal(folder / "versions")
        self._listed: tuple[list[str], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.last_number() > 0

    def folders(self) -> dict[str, list[str]]:
        """Return each partition's current folders, keyed by the partition value as a string."""
        return self._version()["folders"]

    def notes(self) -> dict[str, int]:
        """Return the metadata committed with the data, such as a batch ID."""
        return self._version()["notes"]

    def read(self, partition_values: PartitionValues | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        version = self._version()
        spark = self.folder.spark
        if not version["number"]:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        partitions = (
            version["folders"]
            if partition_values is None
            else sorted(_to_partition_names(partition_values))
        )
        paths = [
            path
            for partition in partitions
            for path in version["folders"].get(partition, [])
        ]
        schema = StructType.fromJson(version["schema"])
        if not paths:
            return create_empty_df(spark, schema)
        if self._listed is None or self._listed[0] != paths:
            reader = spark.read.schema(schema).option(
                "basePath", (self.folder / "data").path
            )
            self._listed = (paths, reader.parquet(*paths).drop("write_id"))
        return self._listed[1]

    def replace(
        self,
        rows: DataFrame,
        partition_values: PartitionValues | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        Rows that belong to any other partition are appended to that partition.
        """
        version = self._version()
        retained = (
            []
            if partition_values is None
            else sorted(
                version["folders"].keys() - _to_partition_names(partition_values)
            )
        )
        folders = {partition: version["folders"][partition] for partition in retained}
        target = (self.folder / "data").new_folder("write_id=w")
        prefix = f"{self.column}="
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows.hint("rebalance", self.column).write.parquet(
            target.path, partitionBy=self.column
        )
        for name in target.names(prefix + "*"):
            folders.setdefault(name.removeprefix(prefix), []).append(
                (target / name).path
            )
        next_version = {
            "number": version["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
            "notes": {**version["notes"], **(notes or {})},
        }
        self._journal.add(next_version["number"], next_version)

    def upsert(self, changes: DataFrame, key: Sequence[str]) -> list[date | int | None]:
        """Upsert rows, rewriting only the affected partitions, and return their partition values.

        ``changes`` must have unique keys and include the partition column. It is evaluated several
        times, so it should come from storage. Other partitions are scanned only for key columns.
        """
        matched_df = self.read().join(changes, list(key), "left_semi")
        partitions_df = (
            matched_df.select(self.column).union(changes.select(self.column)).distinct()
        )
        partition_values = [row[0] for row in partitions_df.collect()]
        if partition_values:
            self.replace(
                upsert(self.read(partition_values), changes, key), partition_values
            )
        return partition_values

    def _version(self) -> dict:
        number = self._journal.last_number()
        return (
            self._journal.read(number)
            if number
            else {"number": 0, "folders": {}, "notes": {}}
        )


def _to_partition_names(partition_values: PartitionValues) -> set[str]:
    return {
        NULL_PARTITION if value is None else str(value) for value in partition_values
    }
