"""Incremental sync of a table's changed rows from source to destination."""

import logging
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tablefollow.config.rules import SettingsError
from tablefollow.config.settings import TableSettings
from tablefollow.functions.names import quote, quote_all
from tablefollow.operators.keyset import Position, find_page_end, page_ends, rows_up_to
from tablefollow.operators.merge import latest_per_key
from tablefollow.operators.ranges import fits_one_task
from tablefollow.session import run_concurrently
from tablefollow.sources.connections import Destination, Source
from tablefollow.sync.control import ControlStore
from tablefollow.sync.state import ActiveRun, format_error
from tablefollow.workspace import removing_intermediates

logger = logging.getLogger(__name__)

# Limits on the page boundaries planned at once and on the query characters logged.
PAGES_PER_PLAN = 10_000
PREVIEW_LENGTH = 200


class FetchResult(NamedTuple):
    """The rows to sync in a run, and whether the result is already known to be empty."""

    rows: DataFrame
    is_empty: bool = False


FetchFn = Callable[[Source, Position], FetchResult]


class Syncer:
    """Syncs tables. Each run reads the stored position, commits rows, and only then is recorded.

    A failing run is tried up to ``attempts`` times in total, then recorded as one error and
    re-raised. Invalid settings are not retried. Sync methods return the number of rows synced.
    """

    def __init__(
        self,
        source_named: Callable[[str], Source],
        destination: Destination,
        control: ControlStore,
        attempts: int = 3,
        retry_seconds: float = 1.0,
    ):
        self.source_named = source_named
        self.destination = destination
        self.control = control
        self.attempts = attempts
        self.retry_seconds = retry_seconds

    def position(self, settings: TableSettings) -> Position:
        """Return the start position of the table's next run."""
        return self.destination.stored_position(settings) or self._recorded_position(
            settings
        )

    def cycle(self, settings: TableSettings) -> int:
        """Sync the next page of ``batch_size`` rows. An empty page counts as a success."""

        def fetch_next_page(source: Source, position: Position) -> FetchResult:
            backlog_df = _read_backlog_for_paging(source, settings, position)
            return _fetch_page(
                backlog_df,
                settings,
                find_page_end(backlog_df, settings.order, settings.batch_size),
            )

        return self._run(settings, fetch_next_page, limit=settings.batch_size)

    def drain(self, settings: TableSettings) -> int:
        """Sync the entire backlog in one run, with the same result as syncing page by page."""

        def fetch_backlog(source: Source, position: Position) -> FetchResult:
            backlog_df = settings.backlog(
                source.read(settings.source_table, position.ts), position
            )
            return FetchResult(
                _parallelize_read(source, settings, backlog_df, position.ts)
            )

        return self._run(settings, fetch_backlog)

    def drain_by_pages(self, settings: TableSettings) -> Iterator[int]:
        """Drain the backlog in cycles, yielding each row count; the caller may stop early.

        The first cycle computes the page boundaries, so later cycles only read their own rows.
        """
        boundaries: deque[Position] = deque()

        def fetch_planned_page(source: Source, position: Position) -> FetchResult:
            backlog_df = _read_backlog_for_paging(source, settings, position)
            if not boundaries:
                boundaries.extend(
                    page_ends(
                        backlog_df, settings.order, settings.batch_size, PAGES_PER_PLAN
                    )
                )
            return _fetch_page(
                backlog_df, settings, boundaries[0] if boundaries else None
            )

        while True:
            yield self._run(settings, fetch_planned_page, limit=settings.batch_size)
            if not boundaries:
                return
            boundaries.popleft()

    def backfill(self, settings: TableSettings, start: datetime, end: datetime) -> int:
        """Sync the rows changed in ``[start, end)`` without advancing the position."""
        watermark_column = quote(settings.watermark_column)
        bounds = (
            f"{watermark_column} >= TIMESTAMP_NTZ '{start}'",
            f"{watermark_column} < TIMESTAMP_NTZ '{end}'",
        )
        backfill_settings = replace(settings, filters=(*settings.filters, *bounds))

        def fetch_time_range(source: Source, _: Position) -> FetchResult:
            df = backfill_settings.wanted_rows(
                source.read(backfill_settings.source_table, start)
            )
            return FetchResult(_parallelize_read(source, backfill_settings, df, start))

        return self._run(backfill_settings, fetch_time_range, advance=False)

    def add_columns(self, table_name: str, columns: Sequence[str]) -> int:
        """Add columns to a table's configuration and backfill them for existing rows.

        No rows are inserted, and other columns and the position are unchanged. Columns missing
        from the source are rejected before the configuration is updated.
        """
        stored_settings = TableSettings.from_stored(self.control.settings(table_name))
        settings = replace(
            stored_settings,
            columns=tuple(dict.fromkeys([*stored_settings.columns, *columns])),
        )
        settings.wanted_rows(
            self.source_named(settings.source_name).read(settings.source_table)
        )
        self.control.update_settings(table_name, columns=list(settings.columns))

        def fetch_added_columns(source: Source, _: Position) -> FetchResult:
            filtered_df = settings.wanted_rows(source.read(settings.source_table))
            deduped_df = _deduplicate_by_key(filtered_df, settings)
            self.destination.prepare(settings, deduped_df.schema)
            updates_df = deduped_df.selectExpr(
                *quote_all(dict.fromkeys([*settings.key, *columns]))
            )
            dest_df = self.destination.read(settings.dest_table)
            return FetchResult(
                updates_df.join(dest_df, list(settings.key), "left_semi")
            )

        return self._run(
            replace(settings, tiebreak=(), defaults={}),
            fetch_added_columns,
            advance=False,
        )

    def run_stored(self, config_row: Row, whole_backlog: bool) -> None:
        """Sync a table from its configuration row. Failures are recorded and logged, not raised."""
        try:
            settings = self._decode(config_row)
            (self.drain if whole_backlog else self.cycle)(settings)
        except Exception as error:
            logger.warning(
                "%s failed: %s", config_row["table_name"], format_error(error)
            )

    def drain_enabled(self, max_workers: int = 8) -> None:
        """Drain all enabled tables concurrently. A failure in one does not stop the others.

        Tables sharing a destination run sequentially by name, so the last writer is deterministic.
        """

        def drain_sequentially(rows: list[Row]) -> None:
            for row in rows:
                self.run_stored(row, whole_backlog=True)

        configs_by_dest = groupby(
            self.control.enabled_settings(), lambda row: row["dest_table"]
        )
        tasks = (partial(drain_sequentially, list(rows)) for _, rows in configs_by_dest)
        run_concurrently(self.control.spark, tasks, max_workers)

    def _decode(self, config_row: Row) -> TableSettings:
        try:
            return TableSettings.from_stored(config_row)
        except SettingsError:
            with self.control.journal(config_row["table_name"]).recording():
                raise

    def _recorded_position(self, settings: TableSettings) -> Position:
        state = self.control.journal(settings.table_name).state()
        position = state.position if state.generation == settings.generation else None
        return position or settings.start

    def _run(
        self,
        settings: TableSettings,
        fetch_fn: FetchFn,
        limit: int | None = None,
        advance: bool = True,
    ) -> int:
        journal = self.control.journal(settings.table_name)
        run_context = journal.recording(
            self._recorded_position(settings), settings.generation
        )
        with removing_intermediates(), run_context as run:
            while True:
                try:
                    position = self.position(settings)
                    query = settings.query_text(position if advance else None, limit)
                    run.log("fetch_start", query_preview=query[:PREVIEW_LENGTH])
                    fetch_result = fetch_fn(
                        self.source_named(settings.source_name), position
                    )
                    self._write(run, settings, fetch_result, advance)
                    break
                except Exception as error:
                    if (
                        isinstance(error, SettingsError)
                        or run.attempts >= self.attempts
                    ):
                        raise
                time.sleep(self.retry_seconds)
                run.attempts += 1
        return run.rows_synced

    def _write(
        self,
        run: ActiveRun,
        settings: TableSettings,
        fetch_result: FetchResult,
        advance: bool,
    ) -> None:
        deduped_df = _deduplicate_by_key(fetch_result.rows, settings)
        self.destination.prepare(settings, deduped_df.schema)
        if fetch_result.is_empty:
            run.log("fetch_complete", row_count=0)
            return
        with self.destination.writing(settings, deduped_df, advance) as (
            row_count,
            end_position,
        ):
            run.log("fetch_complete", row_count=row_count)
            if row_count:
                run.log("write_start", row_count=row_count)
        if row_count:
            run.log("write_complete")
        run.rows_synced, run.position = row_count, end_position


def _parallelize_read(
    source: Source, settings: TableSettings, rows: DataFrame, since: datetime
) -> DataFrame:
    return source.in_parallel(rows, settings.source_table, settings.order, since)


def _read_backlog_for_paging(
    source: Source, settings: TableSettings, position: Position
) -> DataFrame:
    backlog_df = settings.backlog(
        source.read(settings.source_table, position.ts), position
    )
    is_small_batch = fits_one_task(backlog_df.sparkSession, settings.batch_size)
    return (
        backlog_df
        if is_small_batch
        else _parallelize_read(source, settings, backlog_df, position.ts)
    )


def _fetch_page(
    backlog_df: DataFrame, settings: TableSettings, end: Position | None
) -> FetchResult:
    return (
        FetchResult(rows_up_to(backlog_df, settings.order, end))
        if end
        else FetchResult(backlog_df, True)
    )


def _deduplicate_by_key(rows: DataFrame, settings: TableSettings) -> DataFrame:
    order_columns = quote_all([settings.watermark_column, *settings.tiebreak])
    return (
        latest_per_key(rows, settings.key, order_columns) if settings.tiebreak else rows
    )
