"""Long-running service that polls each enabled table at its own adaptive interval."""

import logging
import signal
import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablefollow.config.settings import backoff_from_row
from tablefollow.functions.times import add_seconds, time_column, utc_now
from tablefollow.monitoring.polling import BACKOFF_SETTINGS, with_interval
from tablefollow.sync.control import ControlStore, UnknownTableError
from tablefollow.sync.syncer import Syncer

logger = logging.getLogger(__name__)

# Maximum number of upcoming polls held in memory, regardless of the number of tables.
AGENDA_SIZE = 256
# Retry delay for a poll whose outcome could not be recorded.
UNRECORDED_POLL_PAUSE = timedelta(seconds=30)


class TableRegistry:
    """Tracks which tables are followed, meaning enabled and not cancelled.

    Settings and cancellations are persisted in the control store, so any process can change them.
    """

    def __init__(self, control: ControlStore):
        self.control = control

    def tables(self) -> DataFrame:
        """Return the enabled tables with their ``settings``, poll count and current interval."""
        enabled_df = self.control.enabled()
        settings_df = enabled_df.select(
            "table_name", F.struct("*").alias("settings"), *BACKOFF_SETTINGS
        )
        return with_interval(
            settings_df.join(
                self.control.state_log.states(), "table_name", "left"
            ).selectExpr(
                *settings_df.columns,
                "is_cancelled IS NOT TRUE AS is_followed",
                "coalesce(run_count, 0) AS polls",
                "coalesce(empty_polls, 0) AS empty_polls",
                "last_run_at",
            )
        )

    def agenda(self, since: datetime) -> list[Row]:
        """Return the upcoming polls ordered by ``due_at``.

        Tables with no run at or after ``since`` are due immediately.
        """
        next_poll_at = add_seconds("last_run_at", F.col("interval_seconds"))
        has_run = F.col("last_run_at") >= time_column(since)
        due_at = (
            F.when(has_run, next_poll_at).otherwise(time_column(since)).alias("due_at")
        )
        polls = (
            self.tables().filter("is_followed").select("table_name", "settings", due_at)
        )
        return polls.orderBy("due_at", "table_name").take(AGENDA_SIZE)

    def followed_settings(self, table_name: str) -> Row | None:
        """Return a table's current configuration row, or None if it is not followed."""
        if self.is_cancelled(table_name):
            return None
        return self.control.enabled().filter(F.col("table_name") == table_name).first()

    def is_cancelled(self, table_name: str) -> bool:
        """Return whether the table has been cancelled and not yet resumed."""
        return self.control.journal(table_name).state().is_cancelled

    def cancel(self, table_name: str) -> None:
        """Stop polling a followed table and mark it idle. An in-flight poll may still finish."""
        if self.followed_settings(table_name) is None:
            raise UnknownTableError(f"{table_name} is not being followed")
        self.control.journal(table_name).set_cancelled(True)

    def resume(self, table_name: str) -> None:
        """Resume polling a cancelled table from its stored position."""
        if not self.is_cancelled(table_name):
            raise UnknownTableError(f"{table_name} is not cancelled")
        self.control.journal(table_name).set_cancelled(False)


class _Poll(NamedTuple):
    due_at: datetime
    begun_at: datetime
    result: Future


class Follower:
    """Polls the followed tables. Settings changes take effect on a table's next poll.

    Each poll syncs one page, or the entire backlog if ``whole_backlog`` is set. Every table runs
    its own Spark jobs, so prefer the fleet jobs when syncing thousands of tables.
    """

    def __init__(
        self,
        syncer: Syncer,
        whole_backlog: bool = False,
        workers: int = 8,
        stopping: threading.Event | None = None,
    ):
        self.syncer = syncer
        self.control = syncer.control
        self.roster = TableRegistry(syncer.control)
        self.whole_backlog = whole_backlog
        self.workers = workers
        self._stopping = stopping or threading.Event()
        self._agenda: tuple[tuple, list[Row]] = ((), [])

    def poll(self, table_name: str) -> int | None:
        """Poll a table with its current settings and return the seconds until its next poll.

        If the table is not followed, return None without syncing or recording anything.
        """
        settings = self.roster.followed_settings(table_name)
        if settings is None:
            return None
        self.syncer.run_stored(settings, self.whole_backlog)
        empty_polls = self.control.journal(table_name).state().empty_polls
        return backoff_from_row(settings).interval_after(empty_polls)

    def run(self, seconds: float = float("inf"), tick_seconds: float = 0.2) -> None:
        """Poll until :meth:`stop` is called, SIGINT or SIGTERM is received, or ``seconds`` elapse.

        Waits for in-flight polls to finish. With ``seconds=0``, each table is polled only once.
        """
        started_at, polls = utc_now(), {}
        poll_fn = inheritable_thread_target(self.control.spark)(
            self._poll_unless_cancelled
        )
        with self._stopped_by_signals(), ThreadPoolExecutor(self.workers) as pool:
            while not self._stopping.is_set():
                now = utc_now()
                polls = {
                    name: poll for name, poll in polls.items() if _is_recent(poll, now)
                }
                active_count = sum(not poll.result.done() for poll in polls.values())
                due_polls = [
                    row
                    for row in self._upcoming(started_at)
                    if _is_due(row, polls.get(row.table_name), now)
                    and (row.due_at - started_at).total_seconds() <= seconds
                ]
                if (
                    not due_polls
                    and not active_count
                    and (now - started_at).total_seconds() >= seconds
                ):
                    return
                for row in due_polls[: self.workers - active_count]:
                    polls[row.table_name] = _Poll(
                        row.due_at, now, pool.submit(poll_fn, row.settings)
                    )
                self._stopping.wait(tick_seconds)

    def stop(self) -> None:
        """Signal :meth:`run` to return. Polls that have not started are skipped."""
        self._stopping.set()

    def _upcoming(self, started_at: datetime) -> list[Row]:
        """Return the cached poll schedule, refreshing it if settings or state have changed."""
        try:
            config_table = self.control.config_table
            state_log = self.control.state_log
            cache_key = (
                started_at,
                config_table.version().number,
                state_log.last_entry_no(),
            )
            if cache_key != self._agenda[0]:
                self._agenda = (cache_key, self.roster.agenda(started_at))
        except Exception:
            logger.exception("the control store cannot be read")
            return []
        return self._agenda[1]

    def _poll_unless_cancelled(self, settings: Row) -> None:
        try:
            if not self.roster.is_cancelled(settings.table_name):
                self.syncer.run_stored(settings, self.whole_backlog)
        except Exception:
            logger.exception("the state of %s cannot be read", settings.table_name)

    @contextmanager
    def _stopped_by_signals(self) -> Iterator[None]:
        is_main_thread = threading.current_thread() is threading.main_thread()
        signals = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: self.stop()) for signum in signals
        }
        try:
            yield
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler or signal.SIG_DFL)


def _is_recent(poll: _Poll, now: datetime) -> bool:
    return not poll.result.done() or now - poll.begun_at < UNRECORDED_POLL_PAUSE


def _is_due(row: Row, last: _Poll | None, now: datetime) -> bool:
    """Return whether a poll is due and neither overlaps nor duplicates the table's last poll.

    Recording a poll advances ``due_at``, so an unchanged value identifies the same poll.
    """
    return row.due_at <= now and (
        last is None or last.result.done() and last.due_at != row.due_at
    )
