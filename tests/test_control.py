"""Tests for the control store and the polling service it configures."""

import json
import os
import signal
import threading
import time
from contextlib import suppress
from functools import partial

import duckdb
import pytest

from tablefollow.config.rules import SettingsError
from tablefollow.config.settings import TableSettings
from tablefollow.monitoring.status import STATUS_SCHEMA
from tablefollow.operators.keyset import DEFAULT_START
from tablefollow.sources.journal import Journal
from tablefollow.sync import follower as follower_module
from tablefollow.sync.control import ControlStore, TableExistsError, UnknownTableError
from tablefollow.sync.follower import Follower, TableRegistry
from tablefollow.sync.jobs import follow_all_tables_live, sync_enabled_tables
from tests.comparing import timestamp_at, to_multiset, connect_duckdb, create_df

LIST_COLUMNS = ("columns_json", "filters_json")


def wait_until(condition, seconds: float = 60) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_start_seeds_config_only_when_empty(service, folder):
    new_store = ControlStore(folder / "fresh").start("local").start("production")
    assert [row[:2] for row in new_store.config().collect()] == [
        ("booth_voter", "local")
    ]
    assert new_store.status().isEmpty() and new_store.history().isEmpty()
    service.configure(enabled=False)
    assert service.control.start("local").config().select("table_name").collect() == [
        ("items",)
    ]


def test_create_applies_defaults_and_update_changes_only_given_fields(service):
    service.configure(no_data_threshold=0)
    service.control.update_settings(
        "items", poll_interval=60, batch_size=None, filters=["n = 1"]
    )
    row = service.control.settings("items")
    assert (row.enabled, row.poll_interval, row.batch_size) == (1, 60, 500)
    assert row.no_data_threshold == 0
    assert json.loads(row.filters_json) == ["n = 1"]


def test_rejects_duplicate_tables_unknown_tables_and_invalid_settings(service):
    service.configure()
    with pytest.raises(TableExistsError):
        service.configure()
    for operation in (service.control.update_settings, service.control.delete_settings):
        with pytest.raises(UnknownTableError):
            operation("Items")
    with pytest.raises(SettingsError, match="dest_table, source_name, source_table"):
        service.control.create_settings("bare")
    with pytest.raises(
        SettingsError, match="batch_size, colour, enabled, poll_interval"
    ):
        service.control.update_settings(
            "items", batch_size=True, poll_interval=0, enabled=1, colour=1
        )


def test_position_is_preserved_on_update_and_reset_on_delete(service):
    service.configure()
    service.offer(("a", timestamp_at(0), 1))
    service.syncer.drain_enabled()
    service.control.update_settings("items", batch_size=7)
    config_row = service.control.config().first()
    assert (config_row.last_synced_at, config_row.last_record_id) == (
        timestamp_at(0),
        "a",
    )

    service.control.delete_settings("items")
    service.configure()
    settings = TableSettings.from_stored(service.control.settings("items"))
    assert service.syncer.position(settings) == DEFAULT_START
    assert service.control.config().first().last_synced_at is None
    assert service.control.status().first().total_rows_synced == 1
    assert service.control.history().count() == 1


def inject_concurrent_change(
    monkeypatch, control: ControlStore, concurrent_change
) -> None:
    """Run ``concurrent_change`` once, immediately after the store's next config read."""
    original_read = control.config_table.read
    pending_changes = [concurrent_change]

    def read_then_apply_change(*args):
        config_df = original_read(*args)
        while pending_changes:
            pending_changes.pop()()
        return config_df

    monkeypatch.setattr(control.config_table, "read", read_then_apply_change)


def test_concurrent_creates_conflict_and_concurrent_updates_merge(service, monkeypatch):
    other_service = service.restarted()
    inject_concurrent_change(monkeypatch, service.control, other_service.configure)
    with pytest.raises(TableExistsError):
        service.configure()

    disable = partial(other_service.control.update_settings, "items", enabled=False)
    inject_concurrent_change(monkeypatch, service.control, disable)
    service.control.update_settings("items", batch_size=7)
    assert service.control.config().select("enabled", "batch_size").collect() == [
        (0, 7)
    ]


@pytest.mark.parametrize("fold_after", [20, 200])
def test_prunes_history_only_on_success_and_preserves_totals(service, fold_after):
    service.control.state_log.fold_after = fold_after
    for run_number in range(1, 28):
        with suppress(ConnectionError), service.journal.recording() as run:
            run.rows_synced = run_number
            if run_number > 25:
                raise ConnectionError
        if run_number == 25:
            assert service.control.history().count() == 10

    restarted = service.restarted()
    assert [run.rows_synced for run in restarted.journal.runs(99)] == [
        *range(16, 26),
        0,
        0,
    ]
    assert restarted.control.status().first().total_rows_synced == 325
    assert restarted.journal.state() == service.journal.state()


def test_compaction_recounts_history_only_after_external_write(
    spark, service, monkeypatch
):
    def run_and_compact(instance):
        with instance.journal.recording() as run:
            run.rows_synced = 1
        instance.control.prune_history()

    run_and_compact(service)
    counts, dataframe_cls = [], type(spark.range(0))
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls,
        "count",
        lambda df: counts.append(original_count(df)) or counts[-1],
    )
    run_and_compact(service)
    assert counts == []
    run_and_compact(service.restarted())
    run_and_compact(service)
    assert counts == [3, 4]
    assert service.control.history_table.read().count() == 4


def test_compacted_log_entries_are_not_reread(service, monkeypatch):
    for name in ("items", "other"):
        with service.control.journal(name).recording() as run:
            run.rows_synced, run.position, run.details = (
                4,
                DEFAULT_START,
                {"removed": 1},
            )
    state_before = service.journal.state()
    service.control.prune_history()

    read_paths, original_read = [], Journal.read
    monkeypatch.setattr(
        Journal,
        "read",
        lambda *args: read_paths.append(args[0].folder.path) or original_read(*args),
    )
    restarted = service.restarted()
    assert (
        restarted.control.status().count(),
        restarted.control.history().count(),
    ) == (2, 2)
    assert restarted.journal.state() == state_before
    assert all(path.endswith("/versions") for path in read_paths)


def test_polls_all_tables_when_count_exceeds_queue_size(service, monkeypatch):
    monkeypatch.setattr(follower_module, "AGENDA_SIZE", 1)
    for name in "abc":
        service.configure(name)
    Follower(service.syncer).run(seconds=0)
    assert to_multiset(
        row.table_name for row in service.control.history().collect()
    ) == to_multiset("abc")


def test_new_runs_resume_from_saved_status(spark, service):
    saved_status = (
        "items",
        "error",
        timestamp_at(0),
        5,
        5,
        "old fault",
        timestamp_at(1),
        4,
        2**40,
    )
    service.control.status_table.replace(create_df(spark, STATUS_SCHEMA, saved_status))
    service.configure()
    service.offer(("a", timestamp_at(0), 1))
    service.syncer.drain_enabled()
    status = service.control.status().first()
    assert (status.status, status.consecutive_errors, status.last_error) == (
        "idle",
        0,
        None,
    )
    assert (status.total_rows_synced, status.last_error_at) == (
        2**40 + 1,
        timestamp_at(1),
    )


def test_tables_with_shared_destination_both_succeed(service):
    service.configure("odd", dest_table="items", filters=["n % 2 = 1"])
    service.configure("even", dest_table="items", filters=["n % 2 = 0"])
    service.offer(("a", timestamp_at(0), 1), ("b", timestamp_at(0), 2))
    Follower(service.syncer).run(seconds=0)
    assert service.copied_ids() == ["a", "b"]
    assert to_multiset(
        service.control.history().select("status", "attempts")
    ) == to_multiset([("success", 1)] * 2)


def test_backoff_grows_on_empty_polls_ignores_errors_and_resets_on_data(service):
    service.configure(poll_interval=10, no_data_threshold=1, max_poll_interval=30)
    follower = Follower(service.syncer)
    intervals = [follower.poll("items") for _ in range(2)]
    service.source.failures = 3
    intervals += [
        follower.poll("items"),
        Follower(service.restarted().syncer).poll("items"),
    ]
    service.offer(("a", timestamp_at(0), 1))
    assert [*intervals, follower.poll("items")] == [10, 20, 20, 30, 10]


def test_only_followed_tables_can_be_cancelled(service):
    service.configure()
    service.configure("paused", enabled=False)
    registry = TableRegistry(service.control)
    registry.cancel("items")
    for name in ("items", "paused", "unknown"):
        with pytest.raises(UnknownTableError):
            registry.cancel(name)
    assert registry.tables().select("table_name", "is_followed").collect() == [
        ("items", False)
    ]
    assert Follower(service.restarted().syncer).poll("items") is None
    registry.resume("items")
    assert registry.tables().select("table_name", "is_followed").collect() == [
        ("items", True)
    ]


def test_running_service_detects_changes_and_stops_on_sigterm(service):
    service.offer(("a", timestamp_at(0), 1))
    other_service, finished = service.restarted(), []

    def apply_changes_then_terminate():
        try:
            other_service.configure(poll_interval=1)
            wait_until(lambda: other_service.journal.state().total_rows_synced == 1)
            other_service.offer(("b", timestamp_at(1), 1))
            wait_until(lambda: other_service.journal.state().total_rows_synced == 2)
            finished.append(True)
        finally:
            os.kill(os.getpid(), signal.SIGTERM)

    original_handler = signal.getsignal(signal.SIGTERM)
    operator_thread = threading.Timer(0.5, apply_changes_then_terminate)
    operator_thread.start()
    Follower(service.syncer).run(tick_seconds=0.1)
    operator_thread.join()
    assert finished and service.copied_ids() == ["a", "b"]
    assert service.journal.state().status == "idle"
    assert signal.getsignal(signal.SIGTERM) == original_handler


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "job", [sync_enabled_tables, partial(follow_all_tables_live, seconds=0)]
)
def test_syncs_each_enabled_table_with_its_own_settings(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    results = {row.table_name: row for row in job(spark, data_dir).collect()}
    connection = connect_duckdb(data_dir)
    config = connection.sql("SELECT * FROM local_config WHERE enabled = 1")
    config_rows = [
        dict(zip(config.columns, values, strict=True)) for values in config.fetchall()
    ]
    assert results.keys() == {row["table_name"] for row in config_rows}
    for row in config_rows:
        start = (DEFAULT_START.ts, "0")
        if row["last_synced_at"]:
            start = (row["last_synced_at"], row["last_record_id"] or "0")
        backlog = query_expected_backlog(connection, row, start)
        expected = ("error", 0, *start)
        if backlog is not None:
            expected = ("success", len(backlog), *(backlog[-1] if backlog else start))
        assert tuple(results[row["table_name"]])[1:5] == expected


def query_expected_backlog(
    connection, config: dict, start: tuple
) -> list[tuple] | None:
    """Return the table's backlog as sorted (watermark, key) pairs.

    Return None if the config is malformed, fails in DuckDB or names a source other than ``local``.
    """
    watermark = config["watermark_column"]
    key = config["primary_key"]
    try:
        columns, filters = (json.loads(config[field] or "[]") for field in LIST_COLUMNS)
    except ValueError:
        return None
    filters = [predicate for predicate in filters if predicate.strip()]
    subquery = f"""SELECT {", ".join(columns)}
                 FROM {config["source_table"]} WHERE ({") AND (".join(["true", *filters])})"""
    sql = f"""SELECT {watermark}::TIMESTAMP, {key}::VARCHAR AS key_text FROM ({subquery})
              WHERE {watermark} > '{start[0]}'
                 OR ({watermark} = '{start[0]}' AND {key} > '{start[1]}')
              ORDER BY {watermark}, {key}"""
    try:
        return (
            connection.sql(sql).fetchall() if config["source_name"] == "local" else None
        )
    except duckdb.Error:
        return None
