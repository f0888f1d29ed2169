"""Per-table sync state: position, live status, run records and events.

The run record, position and resulting status are stored together in one state, so they are always
consistent and rows are never double-counted.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from tablefollow.functions.times import utc_now
from tablefollow.operators.keyset import Position

event_logger = logging.getLogger("tablefollow.events")

# Row schema of a serialized TableState.
STATE_SCHEMA = """
    table_name string, status string, last_sync_at timestamp_ntz, last_sync_duration_ms bigint,
    last_sync_rows bigint, last_error string, last_error_at timestamp_ntz,
    consecutive_errors bigint, total_rows_synced bigint, position array<string>, generation string,
    entry_no bigint, updated_at timestamp_ntz, empty_polls bigint, is_cancelled boolean,
    batch_id bigint, run_count bigint, last_run_at timestamp_ntz,
    run struct<status: string, rows_synced: bigint, duration_ms: bigint, error_message: string,
               started_at: timestamp_ntz, completed_at: timestamp_ntz, attempts: int,
               details: map<string, bigint>>"""


@dataclass(frozen=True)
class Run:
    """A completed run. ``details`` holds additional counts, such as quarantined rows."""

    status: str
    rows_synced: int
    duration_ms: int
    error_message: str | None
    started_at: datetime
    completed_at: datetime
    attempts: int
    details: dict[str, int]


@dataclass(frozen=True)
class TableState:
    """A table's state as of one journal entry. ``run`` is set if the entry records a run."""

    table_name: str
    entry_no: int = 0
    status: str = "idle"
    last_sync_at: datetime | None = None
    last_sync_duration_ms: int | None = None
    last_sync_rows: int | None = None
    last_error: str | None = None
    last_error_at: datetime | None = None
    consecutive_errors: int = 0
    total_rows_synced: int = 0
    updated_at: datetime | None = None
    empty_polls: int = 0
    is_cancelled: bool = False
    position: Position | None = None
    generation: str = ""
    batch_id: int | None = None
    run_count: int = 0
    last_run_at: datetime | None = None
    run: Run | None = None

    @classmethod
    def from_record(cls, record: dict) -> "TableState":
        """Deserialize the output of :meth:`as_record`, parsing any ISO timestamp strings."""
        run = record["run"] and Run(**_parse_timestamps(record["run"]))
        position = Position.from_text(record["position"])
        return cls(**_parse_timestamps(record) | {"run": run, "position": position})

    def as_record(self) -> dict:
        """Serialize the state to a dict matching :data:`STATE_SCHEMA`."""
        return asdict(self) | {"position": self.position and self.position.to_text()}

    def after(self, run: Run) -> "TableState":
        """Return the state updated with the result of a completed run."""
        updated = replace(
            self, run=run, run_count=self.run_count + 1, last_run_at=run.completed_at
        )
        if run.status == "error":
            return replace(
                updated,
                status="error",
                last_error=run.error_message,
                last_error_at=run.completed_at,
                consecutive_errors=self.consecutive_errors + 1,
            )
        return replace(
            updated,
            status="idle",
            last_sync_at=run.completed_at,
            last_sync_duration_ms=run.duration_ms if run.rows_synced else 0,
            last_sync_rows=run.rows_synced,
            last_error=None,
            consecutive_errors=0,
            total_rows_synced=self.total_rows_synced + run.rows_synced,
            empty_polls=0 if run.rows_synced else self.empty_polls + 1,
        )


@dataclass
class ActiveRun:
    """An in-progress run, updated by the job. Progress is committed only when it is recorded."""

    table_name: str
    started_at: datetime
    write_line: Callable[[str], None]
    rows_synced: int = 0
    position: Position | None = None
    attempts: int = 1
    details: dict[str, int] = field(default_factory=dict)

    def log(self, event: str, **values: object) -> None:
        """Emit one JSON event line in the format the log jobs expect."""
        base_fields = {"event": event, "table": self.table_name, "timestamp": utc_now()}
        line = json.dumps(base_fields | values, default=datetime.isoformat)
        self.write_line(line)
        event_logger.info(line)

    def close(self, error: Exception | None = None) -> Run:
        """Emit the final events and return the completed run."""
        now = utc_now()
        duration_ms = (now - self.started_at) // timedelta(milliseconds=1)
        status = "success"
        row_count = self.rows_synced
        message = None
        if error is not None:
            status = "error"
            row_count = 0
            message = format_error(error)
            self.log("sync_error", error=message, retry=self.attempts)
        elif row_count:
            self.log("sync_complete", rows=row_count, duration_ms=duration_ms)
            if self.position:
                self.log(
                    "watermark", last_ts=str(self.position.ts), last_id=self.position.id
                )
        else:
            self.log("no_data")
        return Run(
            status,
            row_count,
            duration_ms,
            message,
            self.started_at,
            now,
            self.attempts,
            self.details,
        )


def format_error(error: Exception) -> str:
    """Return the error message without the JVM stack frames included in Spark errors."""
    lines = [
        line
        for line in str(error).splitlines()
        if not line.startswith(("\tat ", "\t... "))
    ]
    return "\n".join(lines).strip() or type(error).__name__


def _parse_timestamps(record: dict) -> dict:
    ts_fields = [
        name
        for name in record
        if name.endswith("_at") and isinstance(record[name], str)
    ]
    return record | {name: datetime.fromisoformat(record[name]) for name in ts_fields}
