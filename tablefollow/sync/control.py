"""The control tables of a deployment: configuration, live status and run history."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.config.rules import DEFAULTS, validate_settings
from tablefollow.config.settings import (
    LOCAL_SOURCE,
    PRODUCTION_SOURCES,
    VERIFIED_VOTERS,
)
from tablefollow.config.stored import move_positions
from tablefollow.functions.times import utc_now
from tablefollow.monitoring.history import RUN_RETENTION_LIMIT
from tablefollow.monitoring.runs import HISTORY_SCHEMA, RUN_ID
from tablefollow.monitoring.status import (
    IS_UNHEALTHY,
    STATUS_SCHEMA,
    apply_single_runs,
    apply_summaries,
    summarize_status,
)
from tablefollow.session import run_concurrently
from tablefollow.sources.files import Folder
from tablefollow.sources.records import records_to_df
from tablefollow.sources.schemas import SCHEMAS
from tablefollow.sources.table import Table, until_first
from tablefollow.sync.state_log import StateLog, TableJournal

CONFIG_SCHEMA = f"{SCHEMAS['sync_config']}, defaults_json string"

# The source of the default table in each mode.
MODES = {"local": LOCAL_SOURCE, "production": PRODUCTION_SOURCES[0]}

_GENERATION_EXPR = "md5(CAST(struct(inserted_at, last_synced_at, last_record_id) AS string)) generation"


class UnknownTableError(LookupError):
    """Raised when a table is not configured or is not being followed."""


class TableExistsError(ValueError):
    """Raised when a table with the same name is already configured."""


class ControlStore:
    """Manages three Parquet control tables in one folder, plus the state log for per-table syncs.

    Multi-table jobs report through :meth:`record_runs` and single-table jobs through
    :meth:`journal`. Each table should use only one of the two. :meth:`config`, :meth:`status`
    and :meth:`history` return a combined view of both.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.config_table = Table(folder / "sync_config")
        self.status_table = Table(folder / "sync_status")
        self.history_table = Table(folder / "sync_history")
        self.state_log = StateLog(folder, self.history_table)

    def create_tables(self, **existing: Folder) -> "ControlStore":
        """Create missing control tables, either empty or seeded from ``existing`` by table name."""
        for name, table, schema in (
            ("sync_config", self.config_table, CONFIG_SCHEMA),
            ("sync_status", self.status_table, STATUS_SCHEMA),
            ("sync_history", self.history_table, HISTORY_SCHEMA),
        ):
            table.create(StructType.fromDDL(schema), starting_from=existing.get(name))
        return self

    def start(self, mode: str) -> "ControlStore":
        """Create missing control tables and add the default table if the configuration is empty."""
        source_name = MODES[mode]
        if self.create_tables().config_table.read().isEmpty():
            self.create_settings(
                VERIFIED_VOTERS.table_name,
                source_name=source_name,
                source_table=VERIFIED_VOTERS.source_table,
                dest_table=VERIFIED_VOTERS.dest_table,
                columns=list(VERIFIED_VOTERS.columns),
                filters=list(VERIFIED_VOTERS.filters),
                timezone_offset=330,
            )
        return self

    def journal(self, table_name: str) -> TableJournal:
        """Return the journal that tracks a table's position, status and runs."""
        return TableJournal(table_name, self.state_log)

    def settings(self, table_name: str) -> Row:
        """Return a table's currently stored configuration row."""
        return _require_configured(
            table_name, _find_settings(self.config_table.read(), table_name)
        )

    def enabled(self) -> DataFrame:
        """Return the enabled tables' configuration, with the same schema as :meth:`settings`."""
        return (
            self.config_table.read()
            .filter("enabled = 1")
            .selectExpr("*", _GENERATION_EXPR)
        )

    def enabled_settings(self) -> Iterator[Row]:
        """Iterate over enabled tables one partition at a time, sorted within each destination."""
        partitioned_df = self.enabled().repartition("dest_table")
        return partitioned_df.sortWithinPartitions(
            "dest_table", "table_name"
        ).toLocalIterator()

    def create_settings(self, table_name: str, /, **values: object) -> None:
        """Configure a new table, starting from the default position."""
        validate_settings(values, creating=True)

        def create_row(current_row: Row | None) -> dict:
            if current_row:
                raise TableExistsError(f"{table_name} is configured already")
            new_row = {"table_name": table_name, "inserted_at": utc_now()}
            return new_row | _serialize_settings(DEFAULTS | values)

        self._change_settings(table_name, create_row)

    def update_settings(self, table_name: str, /, **values: object) -> None:
        """Update the given settings, ignoring None values and preserving the sync position."""
        updates = {name: value for name, value in values.items() if value is not None}
        validate_settings(updates, creating=False)
        self._change_settings(
            table_name,
            lambda row: _require_configured(table_name, row).asDict()
            | _serialize_settings(updates),
        )

    def delete_settings(self, table_name: str) -> None:
        """Delete a table's settings and position, keeping its data, status and history."""

        def delete_row(current_row: Row | None) -> None:
            _require_configured(table_name, current_row)

        self._change_settings(table_name, delete_row)

    def set_positions(self, positions: DataFrame) -> None:
        """Bulk-update ``last_ts`` and ``last_id`` per table. Positions may also be rewound."""
        self.catch_up()
        until_first(
            self.config_table.rewrite, lambda config: move_positions(config, positions)
        )

    def record_runs(self, runs: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append run records, apply them to positions and status, and return the stored records.

        Expects at most one run per table. Its ``last_ts`` and ``last_id`` are the new position,
        or null to leave it unchanged. The append is the commit point; :meth:`catch_up` applies
        the remaining updates, including after a crash.
        """
        metadata = None if batch_id is None else {"batch_id": batch_id}
        commit = until_first(
            self.history_table.append, runs.selectExpr(RUN_ID, "*"), notes=metadata
        )
        self.catch_up()
        if len(self.history_table.version().base) > RUN_RETENTION_LIMIT:
            self.prune_history()
        return commit.rows()

    def catch_up(self) -> None:
        """Apply any pending recorded runs to the stored positions and status."""
        updates = [
            (self.config_table, move_positions),
            (self.status_table, apply_single_runs),
        ]
        run_concurrently(
            self.spark, (partial(self._apply_new_runs, *update) for update in updates)
        )

    def prune_history(self) -> None:
        """Delete stored runs that :meth:`history` no longer returns, preserving the totals."""
        self.state_log.fold()

    def config(self) -> DataFrame:
        """Return the configuration with each table's current position."""
        config = self.config_table.read()
        if not self.state_log.last_entry_no():
            return config
        generations = config.selectExpr("table_name", _GENERATION_EXPR)
        states = self.state_log.states()
        return move_positions(
            config, states.join(generations, generations.columns, "left_semi")
        )

    def status(self) -> DataFrame:
        """Return the live status rows, applying journal state on top of the stored status."""
        stored_status = self.status_table.read()
        if not self.state_log.last_entry_no():
            return stored_status
        return apply_summaries(summarize_status(self.state_log.states()), stored_status)

    def overall_health(self) -> str:
        """Return ``degraded`` if any table is unhealthy, otherwise ``ok``."""
        return "ok" if self.status().filter(IS_UNHEALTHY).isEmpty() else "degraded"

    def history(self) -> DataFrame:
        """Return each table's latest ten runs up to its last success, plus all later errors."""
        return self.state_log.history()

    def event_lines(self) -> DataFrame:
        """Return the JSON events of journalled runs in the schema that the log jobs expect."""
        lines = self.spark.read.text(
            (self.folder / "events").path, recursiveFileLookup=True
        )
        return lines.selectExpr("xxhash64(value) AS line_id", "value AS log_line")

    def _change_settings(
        self, table_name: str, update_fn: Callable[[Row | None], Mapping | None]
    ) -> None:
        """Read, validate and write a table's row against a single configuration version."""

        def replace_row(config: DataFrame) -> DataFrame:
            row = update_fn(_find_settings(config, table_name))
            updated_df = records_to_df(self.spark, [row] if row else [], CONFIG_SCHEMA)
            unchanged_df = config.filter(F.col("table_name") != table_name)
            return unchanged_df.unionByName(updated_df, allowMissingColumns=True)

        until_first(self.config_table.rewrite, replace_row)

    def _apply_new_runs(
        self, table: Table, apply_runs: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        applied_version = 0
        latest_version = self.history_table.version().number
        while True:
            table_version = table.version()
            applied_version = max(
                applied_version, table_version.notes.get("history_version", 0)
            )
            if applied_version >= latest_version:
                return
            runs, metadata = self.history_table.added_by(applied_version + 1), {
                "history_version": applied_version + 1
            }
            with suppress(FileExistsError):
                if runs is not None:
                    table.rewrite(
                        lambda df, runs=runs: apply_runs(df, runs),
                        metadata,
                        table_version,
                    )
                applied_version += 1


def _find_settings(config: DataFrame, table_name: str) -> Row | None:
    return (
        config.filter(F.col("table_name") == table_name)
        .selectExpr("*", _GENERATION_EXPR)
        .first()
    )


def _require_configured(table_name: str, row: Row | None) -> Row:
    if row is None:
        raise UnknownTableError(f"{table_name} is not configured")
    return row


def _serialize_settings(values: Mapping[str, object]) -> dict[str, object]:
    """Serialize settings for storage: lists and dicts as JSON, booleans as integers."""
    serialized: dict[str, object] = {"updated_at": utc_now()}
    for name, value in values.items():
        if isinstance(value, list | dict):
            serialized[f"{name}_json"] = json.dumps(value)
        else:
            serialized[name] = int(value) if isinstance(value, bool) else value
    return serialized
