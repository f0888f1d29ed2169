"""Persistent state for all individually synced tables.

Each state change is appended to a journal shared by all tables, so recording a poll needs no Spark
job. Entries are periodically compacted into Parquet tables. Readers only need those tables and the
few entries since the last compaction, regardless of table count or how long the syncs have run.
"""

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import fields, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.functions.times import utc_now
from tablefollow.monitoring.history import RUN_RETENTION_LIMIT, apply_retention
from tablefollow.monitoring.runs import HISTORY_SCHEMA, RUN_ID, RUN_ORDER
from tablefollow.operators.keyset import Position
from tablefollow.session import run_concurrently
from tablefollow.sources.files import Folder
from tablefollow.sources.journal import Journal
from tablefollow.sources.records import records_to_df
from tablefollow.sources.table import Table, TableVersion, WriteResult, until_first
from tablefollow.sync.state import STATE_SCHEMA, ActiveRun, Run, TableState

logger = logging.getLogger(__name__)

COMPACTION_THRESHOLD = 200

CompactionFn = Callable[[DataFrame, list[TableState]], DataFrame]


class StateLog:
    """State journal, compacted when a run ends with more than ``fold_after`` pending entries."""

    def __init__(
        self,
        folder: Folder,
        history_table: Table,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.events = folder / "events"
        self.fold_after = fold_after
        self._journal = Journal(folder / "journal")
        self._state_table = Table(folder / "sync_state")
        self._history_table = history_table
        self._turn = threading.RLock()
        self._folding = threading.Lock()
        self._known: dict[str, TableState] = {}
        self._read_to: int | None = None
        self._folded_runs: WriteResult | None = None

    def state(self, table_name: str) -> TableState:
        """Return a table's latest state, including updates from other processes."""
        with self._turn:
            if self._read_to is None:
                self._read_to = _last_compacted_entry_no(self._state_table.version())
            if table_name not in self._known:
                self._known[table_name] = self._folded_state(table_name)
            for state in self._entries_after(self._read_to):
                self._known[state.table_name], self._read_to = state, state.entry_no
            return self._known[table_name]

    def change(
        self, table_name: str, update_fn: Callable[[TableState], TableState]
    ) -> None:
        """Append a state update, retrying on conflict with another process (e.g. a cancel)."""

        def append_entry() -> None:
            base_state = replace(self.state(table_name), updated_at=utc_now(), run=None)
            state = replace(update_fn(base_state), entry_no=self._read_to + 1)
            self._journal.add(state.entry_no, state.as_record())
            self._known[table_name], self._read_to = state, state.entry_no

        with self._turn:
            until_first(append_entry)

    def last_entry_no(self) -> int:
        """Return the latest journal sequence number, which increases with every state change."""
        return self._journal.last_number(
            at_least=_last_compacted_entry_no(self._state_table.version())
        )

    def states(self) -> DataFrame:
        """Return every table's latest state, with its position as ``last_ts`` and ``last_id``."""
        return _with_position(
            self._current(self._state_table, STATE_SCHEMA, _upsert_states)
        )

    def history(self) -> DataFrame:
        """Return the retained runs. Each success prunes its table's history to the latest ten."""
        return self._current(self._history_table, HISTORY_SCHEMA, _append_run_history)

    def fold(self) -> None:
        """Compact pending entries into the Parquet tables and prune the history."""
        tasks = [
            partial(until_first, self._fold_runs),
            partial(
                until_first,
                self._fold_into,
                self._state_table,
                STATE_SCHEMA,
                _upsert_states,
            ),
        ]
        run_concurrently(self._state_table.spark, tasks)

    def fold_if_due(self) -> None:
        """Compact if over the threshold, unless another thread is already compacting.

        A failure loses no data, so it is logged rather than raised.
        """
        if not self._folding.acquire(blocking=False):
            return
        try:
            if (
                self._read_to - _last_compacted_entry_no(self._state_table.version())
                > self.fold_after
            ):
                self.fold()
        except Exception:
            logger.exception("the journal could not be folded")
        finally:
            self._folding.release()

    def _fold_runs(self) -> None:
        """Compact run history, reusing the previous row count if the table is unchanged."""
        last_write = self._folded_runs
        is_unchanged = last_write and self._history_table.version().folders == [
            last_write.folder.path
        ]
        compact_fn = partial(
            _append_run_history,
            stored_count=last_write.row_count if is_unchanged else None,
        )
        self._folded_runs = self._fold_into(
            self._history_table, HISTORY_SCHEMA, compact_fn
        )

    def _fold_into(
        self, table: Table, schema: str, compact_fn: CompactionFn
    ) -> WriteResult:
        version = table.create(StructType.fromDDL(schema)).version()
        entries = list(self._entries_after(_last_compacted_entry_no(version)))
        metadata = {"entry_no": _last_compacted_entry_no(version) + len(entries)}
        return table.rewrite(partial(compact_fn, entries=entries), metadata, version)

    def _current(
        self, table: Table, schema: str, compact_fn: CompactionFn
    ) -> DataFrame:
        version = table.version()
        df = (
            table.read(version)
            if version.number
            else records_to_df(table.spark, [], schema)
        )
        return compact_fn(
            df, list(self._entries_after(_last_compacted_entry_no(version)))
        )

    def _entries_after(self, entry_no: int) -> Iterator[TableState]:
        return map(TableState.from_record, self._journal.after(entry_no))

    def _folded_state(self, table_name: str) -> TableState:
        if self._state_table.exists():
            if (
                row := self._state_table.read()
                .filter(F.col("table_name") == table_name)
                .first()
            ):
                return TableState.from_record(row.asDict(recursive=True))
        return TableState(table_name)


class TableJournal:
    """A view of the :class:`StateLog` scoped to one table."""

    def __init__(self, table_name: str, state_log: StateLog):
        self.table_name = table_name
        self._log = state_log

    def state(self) -> TableState:
        """Return the latest stored state, including updates from other processes."""
        return self._log.state(self.table_name)

    def runs(self, limit: int = RUN_RETENTION_LIMIT) -> list[Run]:
        """Return the latest retained runs, oldest first."""
        runs_df = self._log.history().filter(F.col("table_name") == self.table_name)
        sorted_df = runs_df.orderBy(*map(F.desc, RUN_ORDER)).select(
            [field.name for field in fields(Run)]
        )
        return [Run(*row) for row in reversed(sorted_df.take(limit))]

    def set_cancelled(self, is_cancelled: bool) -> None:
        """Set or clear the cancellation flag. Cancelling also marks the table idle."""
        status_update = {"status": "idle"} if is_cancelled else {}
        self._change(
            lambda state: replace(state, is_cancelled=is_cancelled, **status_update)
        )
        if is_cancelled:
            with self._open_run() as run:
                run.log("idle")

    @contextmanager
    def recording(
        self,
        position: Position | None = None,
        generation: str = "",
        batch_id: int | None = None,
    ) -> Iterator[ActiveRun]:
        """Mark the table as running and record the block as one successful or failed run.

        Exceptions are re-raised. If the process is killed inside the block, no run is recorded,
        so the next run starts from the same position.
        """
        with self._open_run() as run:
            watermark = position and {
                "last_timestamp": position.ts,
                "last_id": position.id,
            }
            run.log("sync_start", watermark=watermark)
            self._change(
                lambda state: replace(
                    state,
                    status="running",
                    last_sync_at=state.last_sync_at or run.started_at,
                )
            )
            try:
                yield run
            except Exception as error:
                self._record(run.close(error))
                raise
            progress = (
                {"position": run.position, "generation": generation}
                if run.position
                else {}
            )
            if batch_id is not None:
                progress["batch_id"] = batch_id
            self._record(run.close(), **progress)

    @contextmanager
    def _open_run(self) -> Iterator[ActiveRun]:
        now = utc_now()
        date_folder = self._log.events / f"{now:%Y-%m-%d}"
        with date_folder.writing_lines(
            f"{now:%H%M%S}-{uuid4().hex}.jsonl"
        ) as write_line:
            yield ActiveRun(self.table_name, now, write_line)

    def _record(self, run: Run, **progress: object) -> None:
        self._change(lambda state: replace(state.after(run), **progress))
        self._log.fold_if_due()

    def _change(self, update_fn: Callable[[TableState], TableState]) -> None:
        self._log.change(self.table_name, update_fn)


def _last_compacted_entry_no(version: TableVersion) -> int:
    return version.notes.get("entry_no", 0)


def _upsert_states(folded: DataFrame, entries: list[TableState]) -> DataFrame:
    latest_by_table = {state.table_name: state.as_record() for state in entries}
    updates_df = records_to_df(
        folded.sparkSession, list(latest_by_table.values()), STATE_SCHEMA
    )
    return (
        folded.filter(~F.col("table_name").isin(*latest_by_table)).union(updates_df)
        if latest_by_table
        else folded
    )


def _append_run_history(
    history: DataFrame, entries: list[TableState], stored_count: int | None = None
) -> DataFrame:
    records = [state.as_record() for state in entries if state.run]
    states_df = _with_position(
        records_to_df(history.sparkSession, records, STATE_SCHEMA)
    )
    runs_df = states_df.select("table_name", "run.*", "last_ts", "last_id")
    row_count = None if stored_count is None else stored_count + len(records)
    return apply_retention(
        history.unionByName(runs_df.selectExpr(RUN_ID, "*")), row_count=row_count
    )


def _with_position(states_df: DataFrame) -> DataFrame:
    return states_df.selectExpr(
        "*",
        "CAST(position[0] AS timestamp_ntz) AS last_ts",
        "array_join(slice(position, 2, size(position)), ',') AS last_id",
    )
