"""A versioned Parquet table with atomic commits.

Spark writes each change to a new folder. A journal entry then lists the folders that make up the
table, so failed writes are never visible and readers keep the snapshot they opened.

Upserts are merge-on-read: only the changed rows are written, regardless of upsert or table size.
They are not merged into the base data until :meth:`Table.compact` runs, so schedule it regularly.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.operators.merge import DEFAULTS, IS_REMOVAL, WRITE_NO, apply_changes
from tablefollow.sources.files import Folder, OwnFolder
from tablefollow.sources.journal import Journal
from tablefollow.sources.records import create_empty_df


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the ``base`` data folders and the upserts to apply on top of them.

    Consecutive upserts with the same merge ``rule`` (schema, key and order) share an entry in
    ``changes`` that lists their ``folders``. ``added`` is the folder this version appended or upserted.
    """

    number: int = 0
    schema: dict | None = None
    base: list[str] = field(default_factory=list)
    changes: list[dict] = field(default_factory=list)
    added: str | None = None
    notes: dict[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """All folders that make up the table, oldest first."""
        return [
            *self.base,
            *(path for change in self.changes for path in change["folders"]),
        ]


@dataclass(frozen=True)
class WriteResult:
    """The output of a single write and the metrics observed while writing it."""

    folder: OwnFolder
    schema: StructType
    row_count: int
    measures: dict

    def rows(self) -> DataFrame:
        """Read only this write's rows back from storage."""
        paths = [self.folder.path] if self.row_count else []
        return _scan(self.folder.spark, self.schema.jsonValue(), paths).drop(
            WRITE_NO, DEFAULTS
        )


class Table:
    """A table with optimistic concurrency: the later of two concurrent commits raises FileExistsError.

    The write methods accept ``measures``, aggregate metrics to observe during the write, and
    ``notes``, integer metadata such as a batch ID that is committed atomically with the rows.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._journal = Journal(folder / "versions")

    def version(self) -> TableVersion:
        """Return the current version. Its number is 0 if the table does not exist yet."""
        number = self._journal.last_number()
        return TableVersion(**self._journal.read(number)) if number else TableVersion()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.last_number() > 0

    def create(
        self, schema: StructType, starting_from: Folder | None = None
    ) -> "Table":
        """Create the table if it does not exist, either empty or as a copy of existing Parquet data."""
        if self.exists():
            return self
        if starting_from:
            source_df = _scan(self.spark, schema.jsonValue(), [starting_from.path])
            self._publish(TableVersion(), self._write(source_df))
        else:
            self._commit(TableVersion(), schema=schema.jsonValue())
        return self

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        df = _scan(self.spark, version.schema, version.base)
        for change in version.changes:
            rule, folders = change["rule"], change["folders"]
            changes_df = _scan(self.spark, rule["schema"], folders)
            has_unique_keys = len(folders) == 1 and rule["order"] == [WRITE_NO]
            df = apply_changes(
                df, changes_df, rule["key"], rule["order"], has_unique_keys
            )
        return df

    def added_by(self, version_number: int) -> DataFrame | None:
        """Return the rows that the given version appended or upserted, or None if it did neither."""
        version = TableVersion(**self._journal.read(version_number))
        if version.added is None:
            return None
        is_append = version.added in version.base
        schema = version.schema if is_append else version.changes[-1]["rule"]["schema"]
        return _scan(self.spark, schema, [version.added]).drop(WRITE_NO, DEFAULTS)

    def last_added(self) -> DataFrame | None:
        """Return the result of :meth:`added_by` for the current version."""
        return self.added_by(self._journal.last_number())

    def replace(
        self,
        rows: DataFrame,
        measures: Sequence[Column] = (),
        notes: Mapping[str, int] | None = None,
        rows_per_file: int | None = None,
        check: Callable[[WriteResult], None] | None = None,
    ) -> WriteResult:
        """Overwrite the table. ``check`` runs after the write and can raise to abort the commit."""
        version = self.version()
        result = self._write(rows, measures, rows_per_file)
        if check:
            try:
                check(result)
            except Exception:
                result.folder.remove()
                raise
        return self._publish(version, result, notes)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, int] | None = None,
        version: TableVersion | None = None,
    ) -> WriteResult:
        """Overwrite the table with ``transform`` applied to its rows, failing on a concurrent commit.

        A caller that has already read the table should pass the ``version`` it read.
        """
        version = version or self.version()
        return self._publish(version, self._write(transform(self.read(version))), notes)

    def append(
        self,
        rows: DataFrame,
        measures: Sequence[Column] = (),
        notes: Mapping[str, int] | None = None,
    ) -> WriteResult:
        """Append rows, casting them to the table schema and filling missing columns with null."""
        version = self.version()
        if version.schema:
            empty_df = _scan(self.spark, version.schema, [])
            rows = empty_df.unionByName(rows, allowMissingColumns=True).to(
                empty_df.schema
            )
        result = self._write(rows, measures)
        schema = result.schema.jsonValue()
        path = result.folder.path
        self._commit(
            version, notes, schema=schema, base=[*version.base, path], added=path
        )
        return result

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (WRITE_NO,),
        **options,
    ) -> WriteResult:
        """Insert new keys and update the given columns of existing ones. See :meth:`upserting`."""
        with self.upserting(changes, key, order, **options) as result:
            return result

    @contextmanager
    def upserting(
        self,
        changes: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (WRITE_NO,),
        measures: Sequence[Column] = (),
        notes: Mapping[str, int] | None = None,
        defaults: Mapping[str, Column] | None = None,
    ) -> Iterator[WriteResult]:
        """Stage changed rows and commit them when the block exits without an error.

        For each key, the row that ranks highest by the SQL expressions in ``order`` is kept. By
        default that is the latest upsert, and ``changes`` must have unique keys. Expressions after
        :data:`WRITE_NO` break ties within one upsert. Inserted rows use ``defaults`` for table
        columns missing from ``changes``. See also :func:`apply_changes`.
        """
        version = self.version()
        input_schema = changes.drop(IS_REMOVAL).schema
        table_schema = (
            StructType.fromJson(version.schema) if version.schema else input_schema
        )
        staged_df = _with_defaults(
            _cast_to_stored_types(changes, table_schema), table_schema, defaults or {}
        )
        staged_df = staged_df.selectExpr("*", f"{version.number + 1}L AS {WRITE_NO}")
        result = self._write(staged_df, measures)
        yield result

        pending_version = replace(version, schema=table_schema.toNullable().jsonValue())
        if result.row_count:
            rule = {
                "schema": result.schema.jsonValue(),
                "key": list(key),
                "order": list(order),
            }
            path = result.folder.path
            self._commit(
                pending_version,
                notes,
                changes=_append_change_folder(version.changes, rule, path),
                added=path,
            )
        else:
            result.folder.remove()
            if notes or not version.number:
                self._commit(pending_version, notes)

    def compact(self) -> list[str]:
        """Compact the table into one folder that any Parquet reader can read, and return it in a list.

        Concurrent appends and upserts are allowed and stay in their own folders.
        """
        snapshot = self.version()
        if len(snapshot.base) <= 1 and not snapshot.changes:
            return snapshot.base
        result = self._write(self.read(snapshot))
        compacted_paths = set(snapshot.folders)

        current_version = self.version()
        appended_paths = [
            path for path in current_version.base if path not in compacted_paths
        ]
        if not compacted_paths <= set(current_version.folders):
            raise FileExistsError(
                f"{self.folder.path} was rewritten during its compaction"
            )
        changes = [
            {**change, "folders": new_paths}
            for change in current_version.changes
            if (
                new_paths := [
                    path for path in change["folders"] if path not in compacted_paths
                ]
            )
        ]
        base = [result.folder.path, *appended_paths]
        self._commit(
            current_version,
            schema=result.schema.jsonValue(),
            base=base,
            changes=changes,
        )
        return [result.folder.path]

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version, safe to delete once no job uses them."""
        active_paths = set(self.version().folders)
        data_folder = self.folder / "data"
        return [
            (data_folder / name).path
            for name in data_folder.names()
            if (data_folder / name).path not in active_paths
        ]

    def _write(
        self,
        rows: DataFrame,
        measures: Sequence[Column] = (),
        rows_per_file: int | None = None,
    ) -> WriteResult:
        folder = (self.folder / "data").new_folder()
        observation = Observation()
        writer = rows.observe(
            observation, F.expr("count(1) AS row_count"), *measures
        ).write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(folder.path)
        metrics = dict(observation.get)
        return WriteResult(
            folder, rows.schema.toNullable(), metrics.pop("row_count"), metrics
        )

    def _publish(
        self,
        version: TableVersion,
        result: WriteResult,
        notes: Mapping[str, int] | None = None,
    ) -> WriteResult:
        schema = result.schema.jsonValue()
        self._commit(
            version, notes, schema=schema, base=[result.folder.path], changes=[]
        )
        return result

    def _commit(
        self, version: TableVersion, notes: Mapping[str, int] | None = None, **updates
    ) -> None:
        updates = {
            "added": None,
            "notes": {**version.notes, **(notes or {})},
            **updates,
        }
        next_version = replace(version, number=version.number + 1, **updates)
        self._journal.add(next_version.number, asdict(next_version))


def until_first(write: Callable, *arguments, **options):
    """Retry a write on commit conflicts until it succeeds, so neither writer's change is lost."""
    while True:
        with suppress(FileExistsError):
            return write(*arguments, **options)


def _scan(spark: SparkSession, schema_json: dict, paths: Collection[str]) -> DataFrame:
    schema = StructType.fromJson(schema_json)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def _append_change_folder(changes: list[dict], rule: dict, path: str) -> list[dict]:
    if changes and changes[-1]["rule"] == rule:
        return [
            *changes[:-1],
            {"rule": rule, "folders": [*changes[-1]["folders"], path]},
        ]
    return [*changes, {"rule": rule, "folders": [path]}]


def _with_defaults(
    rows: DataFrame, table_schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Add defaults for missing columns at write time, so values such as a load timestamp stay fixed."""
    missing_columns = sorted(defaults.keys() - set(rows.columns))
    default_exprs = [
        defaults[name].cast(table_schema[name].dataType).alias(name)
        for name in missing_columns
    ]
    return (
        rows.withColumn(DEFAULTS, F.struct(*default_exprs)) if default_exprs else rows
    )


def _cast_to_stored_types(rows: DataFrame, table_schema: StructType) -> DataFrame:
    """Cast to the table's column types up front, so incompatible values fail the write."""
    table_fields = {column.name: column for column in table_schema}
    target_schema = StructType(
        [table_fields.get(column.name, column) for column in rows.schema]
    ).toNullable()
    return rows if target_schema == rows.schema.toNullable() else rows.to(target_schema)
