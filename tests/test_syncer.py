"""Tests for single-table syncs: watermarks, run history, events, retries and crash recovery."""

import json
from contextlib import contextmanager, suppress
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tablefollow.config.rules import SettingsError
from tablefollow.logs.cycles import build_cycles, build_event_trails, get_live_status
from tablefollow.operators.keyset import DEFAULT_START, Position
from tablefollow.sync import syncer as syncer_module
from tablefollow.sync.follower import Follower
from tests.comparing import timestamp_at, to_multiset
from tests.service import ITEMS


def test_cycle_copies_one_page_and_persists_watermark(service):
    service.offer(
        ("b", timestamp_at(1), 1),
        ("a", timestamp_at(1), 1),
        ("c", timestamp_at(1), 1),
        ("skipped", timestamp_at(0), 0),
    )
    assert service.syncer.cycle(ITEMS) == 2
    assert service.copied_ids() == ["a", "b"]
    assert service.restarted().syncer.position(ITEMS) == Position(
        timestamp_at(1), ("b",)
    )
    state = service.journal.state()
    assert (state.status, state.last_sync_rows, state.total_rows_synced) == (
        "idle",
        2,
        2,
    )


def test_empty_page_succeeds_without_advancing_watermark(service):
    assert service.syncer.cycle(ITEMS) == 0
    assert (service.syncer.position(ITEMS), service.copied_ids()) == (DEFAULT_START, [])
    assert [(run.status, run.rows_synced) for run in service.journal.runs()] == [
        ("success", 0)
    ]
    assert service.journal.state().last_sync_duration_ms == 0


def test_syncs_updates_but_ignores_deletes_and_late_arriving_rows(service):
    service.offer(
        ("a", timestamp_at(5), 1), ("b", timestamp_at(5), 1), ("c", timestamp_at(5), 1)
    )
    assert list(service.syncer.drain_by_pages(ITEMS)) == [2, 1, 0]
    service.offer(
        ("a", timestamp_at(6), 7), ("late", timestamp_at(4), 1), ("unstamped", None, 1)
    )
    assert [service.syncer.drain(ITEMS), service.syncer.drain(ITEMS)] == [1, 0]
    assert to_multiset(service.copied()) == to_multiset(
        [
            ("a", timestamp_at(6), 7),
            ("b", timestamp_at(5), 1),
            ("c", timestamp_at(5), 1),
        ]
    )


def test_or_filter_does_not_bypass_watermark(service):
    service.offer(("old", timestamp_at(-(10**6)), 2), ("new", timestamp_at(0), 2))
    service.syncer.drain(replace(ITEMS, filters=("n = 1 OR n = 2 -- either", " ")))
    assert service.copied_ids() == ["new"]


def test_backfill_uses_half_open_interval_and_preserves_watermark(service):
    service.offer(
        ("a", timestamp_at(0), 1), ("b", timestamp_at(1), 1), ("c", timestamp_at(2), 1)
    )
    assert service.syncer.backfill(ITEMS, timestamp_at(0), timestamp_at(2)) == 2
    assert (service.copied_ids(), service.syncer.position(ITEMS)) == (
        ["a", "b"],
        DEFAULT_START,
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"columns": ()}, "lacks 'updated_at', 'id'"),
        ({"columns": ("id", "n")}, "lacks 'updated_at'"),
        ({"columns": ("id", "id", "updated_at")}, "repeats 'id'"),
        ({"columns": ("id", "updated_at", "N")}, "source table lacks 'N'"),
        ({"watermark_column": "n"}, "no time or date"),
        ({"filters": ("n > > 0",)}, "unusable filter"),
        ({"filters": ("n = 1) OR (true",)}, "unusable filter"),
        ({"filters": ("absent = 1",)}, "unusable filter"),
        (
            {"key": ("n",), "start": Position(timestamp_at(0), ("x",))},
            "no value of the key",
        ),
        ({"key": ("id", "n")}, "does not fit the key"),
    ],
)
def test_invalid_settings_record_one_error_without_retry_or_write(
    service, change, complaint
):
    with pytest.raises(SettingsError, match=complaint):
        service.syncer.cycle(replace(ITEMS, **change))
    assert [(run.status, run.attempts) for run in service.journal.runs()] == [
        ("error", 1)
    ]
    assert not service.destination.exists()


def test_retry_succeeds_after_two_failed_reads(service):
    service.offer(("a", timestamp_at(0), 1))
    service.source.failures = 2
    assert service.syncer.drain(ITEMS) == 1
    assert [(run.status, run.attempts) for run in service.journal.runs()] == [
        ("success", 3)
    ]


def test_exhausted_retries_record_one_error_cleared_by_next_success(service):
    service.source.failures = 3
    with pytest.raises(ConnectionError):
        service.syncer.drain(ITEMS)
    error_state = service.journal.state()
    assert (
        error_state.status,
        error_state.consecutive_errors,
        error_state.last_error,
    ) == ("error", 1, "no route")
    service.syncer.drain(ITEMS)
    state = service.journal.state()
    assert (state.status, state.consecutive_errors, state.last_error) == (
        "idle",
        0,
        None,
    )
    assert state.last_error_at == error_state.last_error_at
    assert [run.status for run in service.journal.runs()] == ["error", "success"]


def test_failed_write_leaves_rows_and_watermark_unchanged(service):
    service.offer(
        ("a", timestamp_at(0), 1),
        ("b", timestamp_at(1), 1),
        ("c", timestamp_at(2), 1),
        ("d", timestamp_at(3), 0),
    )
    service.syncer.cycle(ITEMS)
    with pytest.raises(PySparkException):
        service.syncer.drain(replace(ITEMS, filters=("1 / n > 0",)))
    assert service.copied_ids() == ["a", "b"]
    assert service.syncer.position(ITEMS) == Position(timestamp_at(1), ("b",))
    assert "DIVIDE_BY_ZERO" in service.journal.state().last_error


def test_rows_written_before_crash_are_replayed_and_counted_once(service, monkeypatch):
    service.offer(("a", timestamp_at(0), 1), ("b", timestamp_at(1), 1))
    original_writing = service.warehouse.writing

    @contextmanager
    def write_then_crash(*args):
        with original_writing(*args) as fetched:
            yield fetched
        raise SystemExit

    monkeypatch.setattr(service.warehouse, "writing", write_then_crash)
    with pytest.raises(SystemExit):
        service.syncer.drain(ITEMS)

    service = service.restarted()
    assert (service.journal.state().status, service.journal.runs()) == ("running", [])
    assert service.syncer.drain(ITEMS) == 2
    assert (service.copied_ids(), service.journal.state().total_rows_synced) == (
        ["a", "b"],
        2,
    )


def test_log_jobs_parse_events_from_real_runs(service):
    service.offer(("a", timestamp_at(0.5), 1))
    service.syncer.cycle(ITEMS)
    service.syncer.cycle(ITEMS)
    service.source.failures = 3
    with pytest.raises(ConnectionError):
        service.syncer.cycle(ITEMS)

    log_df = service.control.event_lines()
    outcomes = (
        build_cycles(log_df)
        .orderBy("started_at")
        .select("outcome", "attempts")
        .collect()
    )
    assert outcomes == [("success", 1), ("empty", 1), ("error", 3)]
    status_columns = [
        "status",
        "last_sync_rows",
        "last_error",
        "consecutive_errors",
        "total_rows_synced",
    ]
    assert to_multiset(get_live_status(log_df).select(status_columns)) == to_multiset(
        service.control.status().select(status_columns)
    )
    events = [json.loads(row.log_line) for row in log_df.collect()]
    (watermark_event,) = (event for event in events if event["event"] == "watermark")
    assert (watermark_event["last_ts"], watermark_event["last_id"]) == (
        "2026-07-11 00:00:00.500000",
        "a",
    )


@pytest.mark.parametrize("method", ["cycle", "drain"])
def test_events_are_ordered_and_empty_run_logs_no_write(service, method):
    service.offer(("a", timestamp_at(0), 1), ("b", timestamp_at(1), 1))
    for _ in range(2):
        getattr(service.syncer, method)(ITEMS)
    fetch_events = ["sync_start", "fetch_start", "fetch_complete"]
    write_events = ["write_start", "write_complete", "sync_complete", "watermark"]
    assert sorted(build_event_trails(service.control.event_lines()).collect()) == [
        ("items", 1, [*fetch_events, *write_events], 2, 2, "b"),
        ("items", 2, [*fetch_events, "no_data"], 0, None, None),
    ]


def test_logged_query_returns_the_synced_page(spark, service):
    settings = replace(
        ITEMS,
        filters=("n = 1 OR n = 2 -- either",),
        start=Position(timestamp_at(1), ("b'",)),
    )
    service.offer(
        *(
            (key, timestamp_at(second), 1)
            for key, second in zip("abcde", [2, 1, 1, 0, 3])
        )
    )
    service.syncer.cycle(settings)
    query = settings.query_text(settings.start, settings.batch_size)
    service.source.read("items").createOrReplaceTempView("items")
    assert (
        to_multiset(spark.sql(query))
        == to_multiset(service.copied())
        == to_multiset([("c", timestamp_at(1), 1), ("a", timestamp_at(2), 1)])
    )
    events = [
        json.loads(row.log_line) for row in service.control.event_lines().collect()
    ]
    assert [event["query_preview"] for event in events if "query_preview" in event] == [
        query[:200]
    ]


def test_unreachable_destination_records_one_error_after_three_attempts(
    service, monkeypatch
):
    calls = []

    def raise_connection_error(settings):
        calls.append(settings)
        raise ConnectionError("destination down")

    monkeypatch.setattr(service.warehouse, "stored_position", raise_connection_error)
    with suppress(ConnectionError):
        service.syncer.cycle(ITEMS)
    assert [(run.status, run.attempts) for run in service.journal.runs()] == [
        ("error", 3)
    ]
    assert (len(calls), service.control.overall_health()) == (3, "degraded")


def test_drain_by_pages_computes_boundaries_once_and_continues_past_empty_page(
    service, monkeypatch
):
    calls = []
    original_page_ends = syncer_module.page_ends
    monkeypatch.setattr(
        syncer_module,
        "page_ends",
        lambda *args: calls.append(args) or original_page_ends(*args),
    )
    rows = [(key, timestamp_at(0), 1) for key in "abcdefg"]
    service.offer(*rows)
    pages = service.syncer.drain_by_pages(ITEMS)
    assert next(pages) == 2
    service.offer(*rows[4:])
    assert ([next(pages) for _ in range(3)], len(calls)) == ([0, 2, 1], 1)
    assert (list(pages), service.copied_ids()) == ([0], [*"abefg"])


def test_service_applies_defaults_and_backfills_added_column(service):
    service.configure(
        columns=["id", "updated_at"], defaults={"n": "-1", "origin": "'sync'"}
    )
    service.offer(("a", timestamp_at(0), 1), ("gone", timestamp_at(1), 2))
    Follower(service.syncer).poll("items")
    assert to_multiset(service.copied()) == to_multiset(
        [("a", timestamp_at(0), -1, "sync"), ("gone", timestamp_at(1), -1, "sync")]
    )

    service.offer(("a", timestamp_at(5), None), ("new", timestamp_at(6), 3))
    with pytest.raises(SettingsError, match="source table lacks 'typo'"):
        service.syncer.add_columns("items", ["typo"])
    assert service.syncer.add_columns("items", ["n"]) == 1
    assert to_multiset(service.copied()) == to_multiset(
        [("a", timestamp_at(0), None, "sync"), ("gone", timestamp_at(1), -1, "sync")]
    )
    stored_config = service.control.config().first()
    assert (stored_config.columns_json, stored_config.last_record_id) == (
        '["id", "updated_at", "n"]',
        "gone",
    )
