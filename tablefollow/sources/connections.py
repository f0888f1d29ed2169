"""Named sources and destinations, and the settings file that configures them."""

import os
import re
import threading
import tomllib
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.config.rules import SettingsError
from tablefollow.config.settings import TableSettings
from tablefollow.functions.names import quote
from tablefollow.operators.keyset import Position, last_position
from tablefollow.sources.database import Database
from tablefollow.sources.files import Folder, to_folder_name
from tablefollow.sources.inputs import read_input
from tablefollow.sources.records import create_empty_df
from tablefollow.sources.table import Table

_ENV_VAR_PATTERN = re.compile(r"\$\{(?P<name>\w+)(?::(?P<default>[^}]*))?\}")


class Source(Protocol):
    """Interface for reading source tables."""

    def read(self, table: str, since: datetime | None = None) -> DataFrame:
        """Read the current table. Implementations may skip rows last modified before ``since``.

        Raise ``SettingsError`` if the table does not exist.
        """

    def in_parallel(
        self, df: DataFrame, table: str, order: Sequence[str], since: datetime
    ) -> DataFrame:
        """Return the same slice of the table, partitioned for parallel reads.

        If the reads do not share a snapshot, the slice must end at a position that existed before
        they started.
        """


class Destination(Protocol):
    """Interface for writing to destination tables."""

    def prepare(self, settings: TableSettings, schema: StructType) -> None:
        """Ensure that the destination table exists, or raise ``SettingsError``."""

    def stored_position(self, settings: TableSettings) -> Position | None:
        """Return the position committed with the data, if the destination stores one."""

    def read(self, table: str) -> DataFrame:
        """Read the current contents of the table."""

    def writing(
        self, settings: TableSettings, df: DataFrame, advance_position: bool
    ) -> AbstractContextManager[tuple[int, Position | None]]:
        """Stage the rows and upsert them atomically when the context exits.

        Yields the row count and the maximum position (None unless ``advance_position`` is set).
        """


class ParquetSource:
    """A source directory that exposes the configured tables, each stored as ``<name>.parquet``.

    ``day_partitions`` maps each table partitioned by watermark date to its partition column.
    A poll then prunes the partitions before the date of its position.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Collection[str],
        day_partitions: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self.day_partitions = day_partitions or {}

    def read(self, table: str, since: datetime | None = None) -> DataFrame:
        """Read the table's current files, pruning date partitions before ``since`` if possible."""
        if table not in self.tables:
            raise SettingsError(f"unknown source table {table!r}")
        df = read_input(self.spark, self.path, table)
        partition_col = self.day_partitions.get(table)
        return (
            df.filter(f"{quote(partition_col)} >= DATE '{since.date()}'")
            if partition_col and since
            else df
        )

    def in_parallel(
        self, df: DataFrame, table: str, order: Sequence[str], since: datetime
    ) -> DataFrame:
        """Return ``df`` unchanged, since Spark already parallelizes file reads."""
        return df


class Warehouse:
    """A directory of destination tables. A per-table lock serializes writes across threads."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._tables: dict[str, Table] = {}
        self._turns: dict[str, threading.Lock] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(name, Table(self.folder / to_folder_name(name)))

    def prepare(self, settings: TableSettings, schema: StructType) -> None:
        """Create the table if it does not exist, using ``schema`` plus columns with defaults."""
        default_only_cols = sorted(settings.defaults.keys() - set(schema.names))
        with self._turn(settings):
            table = self.table(settings.dest_table)
            if not table.exists():
                default_exprs = {
                    name: F.expr(settings.defaults[name]) for name in default_only_cols
                }
                empty_df = create_empty_df(table.spark, schema).withColumns(
                    default_exprs
                )
                table.create(empty_df.schema.toNullable())
            existing_cols = StructType.fromJson(table.version().schema).names
        if missing := [name for name in default_only_cols if name not in existing_cols]:
            raise SettingsError(
                f"the destination table lacks {', '.join(map(repr, missing))}"
            )

    def read(self, table: str) -> DataFrame:
        """Read the named table."""
        return self.table(table).read()

    def stored_position(self, settings: TableSettings) -> None:
        """Return None: run records track positions, and replaying a page after a crash is safe."""

    @contextmanager
    def writing(
        self, settings: TableSettings, df: DataFrame, advance_position: bool
    ) -> Iterator[tuple[int, Position | None]]:
        """Stage rows in a new directory, computing the position during the write, then commit."""
        upsert_context = self.table(settings.dest_table).upserting(
            df,
            settings.key,
            measures=[last_position(settings.order)] if advance_position else [],
            defaults={name: F.expr(sql) for name, sql in settings.defaults.items()},
        )
        with self._turn(settings), upsert_context as result:
            yield result.row_count, Position.from_text(
                result.measures.get("last_position")
            )

    def _turn(self, settings: TableSettings) -> threading.Lock:
        return self._turns.setdefault(settings.dest_table, threading.Lock())


class Connections:
    """Connection settings with ``sources`` and ``destinations`` sections, each keyed by name.

    An entry with a ``url`` is a database and takes the arguments of :class:`Database`. An entry
    with a ``path`` is a directory of Parquet tables; as a source it lists its ``tables``. Strings
    may reference environment variables as ``${NAME}`` or ``${NAME:default}``. These are resolved
    when the entry is used, so a machine needs only the secrets for the sources that it reads.
    """

    def __init__(
        self, spark: SparkSession, settings: Mapping[str, Mapping[str, Mapping]]
    ):
        self.spark = spark
        self.settings = settings

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Connections":
        """Read the settings from a TOML file."""
        with open(path, "rb") as file:
            return cls(spark, tomllib.load(file))

    def source(self, name: str) -> Source:
        """Return the named source. Raise ``SettingsError`` if it is not configured."""
        entry = self._entry("source", name)
        return (Database if "url" in entry else ParquetSource)(self.spark, **entry)

    def destination(self, name: str) -> Destination:
        """Return the named destination. Raise ``SettingsError`` if it is not configured."""
        entry = self._entry("destination", name)
        if "url" in entry:
            return Database(self.spark, **entry)
        return Warehouse(Folder(self.spark, entry["path"]))

    def _entry(self, role: str, name: str) -> dict:
        entries = self.settings.get(f"{role}s", {})
        if name not in entries:
            raise SettingsError(f"unknown {role} {name!r}")
        return {
            option: (
                _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
                if isinstance(value, str)
                else value
            )
            for option, value in entries[name].items()
        }


def _resolve_env_var(variable: re.Match) -> str:
    value = os.environ.get(variable["name"], variable["default"])
    if value is None:
        raise SettingsError(f"the environment variable {variable['name']} is not set")
    return value
