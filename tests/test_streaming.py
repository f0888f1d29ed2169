"""Tests for streaming jobs with late data, replayed micro-batches and crashes between writes."""

from contextlib import suppress
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from tablefollow.equivalent_sql import load_statements
from tablefollow.monitoring.runs import ERROR_STREAK
from tablefollow.sources.inputs import read_input
from tablefollow.sources.journal import Journal
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.sources.schemas import SCHEMAS
from tablefollow.streaming.jobs import stream_status_board
from tablefollow.streaming.log_lines import HourlyThroughput
from tablefollow.streaming.replay import stage_batches
from tablefollow.streaming.runs import PollSchedule, SourceAlerts, StatusTracker
from tablefollow.streaming.settings import EnabledTables
from tablefollow.streaming.state import StreakCounter
from tablefollow.streaming.versions import (
    RemovalFollower,
    TableFollower,
    VersionIngestion,
)
from tests.comparing import assert_matches_sql, timestamp_at, create_df
from tests.service import ITEM_SCHEMA, ITEMS

STATEMENTS = load_statements()
FEED_SCHEMA = f"change_id bigint, source_name string, {ITEM_SCHEMA}"


def runs(spark, *outcomes: tuple[int, str]):
    rows = [
        (
            run_id,
            "t",
            status,
            1,
            1,
            f"fault {run_id}",
            timestamp_at(run_id),
            timestamp_at(run_id),
        )
        for run_id, status in outcomes
    ]
    return create_df(spark, SCHEMAS["sync_history"], *rows)


@pytest.fixture
def write_with_crashes(monkeypatch):
    """Return a batch writer that simulates a crash after each commit recording a new batch ID.

    Each batch is retried until it succeeds, then replayed once more.
    """
    original_add = Journal.add

    def commit_and_crash(journal, version, entry):
        previous_entry = journal.read(version - 1) if version > 1 else {}
        original_add(journal, version, entry)
        if entry.get("notes", {}).get("batch_id") != previous_entry.get(
            "notes", {}
        ).get("batch_id"):
            raise SystemExit

    def write_batches(job, *batches):
        for batch_id, batch_df in enumerate(batches):
            successful_writes = 0
            while successful_writes < 2:
                with suppress(SystemExit):
                    job.write_batch(job.transform(batch_df), batch_id)
                    successful_writes += 1

    monkeypatch.setattr(Journal, "add", commit_and_crash)
    return write_batches


def test_late_success_shortens_existing_error_streak(spark, folder, write_with_crashes):
    job = StatusTracker(folder)
    errors_df = runs(spark, (1, "error"), (3, "error"), (4, "error"))
    write_with_crashes(job, errors_df, runs(spark, (2, "success")))
    status_df = job.board().select(
        "status", "consecutive_errors", "last_error", "total_rows_synced"
    )
    assert status_df.collect() == [("error", 2, "fault 4", 1)]


def test_late_runs_retract_alert(spark, folder, write_with_crashes):
    job = SourceAlerts(
        folder, create_df(spark, "table_name string, source_name string", ("t", "shop"))
    )
    errors_df = runs(spark, *((run_id, "error") for run_id in (1, 2, 3)))
    write_with_crashes(job, errors_df)
    assert job.alerts.read().collect() == [("shop", timestamp_at(0), 3, 3, 1)]
    write_with_crashes(
        job, errors_df, runs(spark, *((run_id, "success") for run_id in (4, 5, 6)))
    )
    assert job.alerts.read().isEmpty()


def test_versions_are_ingested_exactly_once(spark, service, folder, write_with_crashes):
    job = VersionIngestion(folder, ITEMS, service.journal)
    valid_row = (1, "shop", "a", timestamp_at(1), 1)
    skipped_row = (2, "shop", "b", None, 1)
    batches = [
        [valid_row, valid_row, skipped_row],
        [],
        [skipped_row, valid_row, (3, "shop", "a", timestamp_at(0), 1)],
    ]
    write_with_crashes(job, *(create_df(spark, FEED_SCHEMA, *rows) for rows in batches))
    assert job.totals().collect() == [("shop", 2, 1, timestamp_at(1), "a")]
    assert sorted(row.change_id for row in job.landed.read().collect()) == [1, 3]
    assert [run.rows_synced for run in service.journal.runs()] == [1, 0, 1]


def test_log_lines_are_deduplicated_across_batches(
    spark, awkward_dir, folder, write_with_crashes
):
    job = HourlyThroughput(folder)
    log_df = read_input(spark, awkward_dir, "sync_log")
    write_with_crashes(
        job, log_df.filter("line_id >= 500"), log_df.filter("line_id < 1000")
    )
    assert_matches_sql(
        job.hours.read(), STATEMENTS["stream_log_throughput"], awkward_dir
    )


def test_running_table_follower_keeps_latest_version(spark, service, folder):
    service.destination.replace(
        create_df(spark, ITEM_SCHEMA, ("a", timestamp_at(999), 7))
    )
    job = TableFollower(folder, ITEMS, service.destination, service.journal)
    feed_df = create_df(
        spark,
        FEED_SCHEMA,
        *((n, "shop", "a", timestamp_at(n // 2), n) for n in range(1, 40)),
    )
    query = None
    for stream_df in stage_batches(feed_df, folder):
        query = query or job.start(stream_df, every="100 milliseconds")
        query.processAllAvailable()
    query.stop()
    assert service.copied().collect() == [("a", timestamp_at(19), 39, 39)]
    assert len(service.journal.runs()) == 3


def test_streak_counter_handles_out_of_order_runs(spark, folder):
    rng = Random(0)
    counter = StreakCounter(folder, ERROR_STREAK)
    rows = [
        (n, f"t{n % 30}", rng.choice(["success", *["error"] * 4])) for n in range(300)
    ]
    rng.shuffle(rows)
    for batch_id in range(3):
        batch_rows = [
            (*row, 0, 0, None, timestamp_at(0), timestamp_at(row[0] // 50))
            for row in rows[batch_id::3]
        ]
        counter.update(create_df(spark, SCHEMAS["sync_history"], *batch_rows), batch_id)
        counter.compact()
    expected = {}
    for _, table_name, status in sorted(rows):
        expected[table_name] = (
            expected.get(table_name, 0) + 1 if status == "error" else 0
        )
    assert (
        dict(counter.counters.read().select("table_name", "length").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "name"), [(PollSchedule, "sync_history"), (EnabledTables, "api_requests")]
)
def test_single_table_batch_accesses_one_partition(
    spark, sample_dir, folder, monkeypatch, kind, name
):
    job = kind(folder, read_input(spark, sample_dir, "sync_config"))
    df = job.transform(read_input(spark, sample_dir, name))
    job.write_batch(df.filter("table_name != 'member_activity'"), 0)

    accessed_partitions = set()
    original_read = PartitionedTable.read
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(
        PartitionedTable,
        "read",
        lambda *args: accessed_partitions.update(args[1]) or original_read(*args),
    )
    monkeypatch.setattr(
        PartitionedTable,
        "replace",
        lambda *args: accessed_partitions.update(args[2]) or original_replace(*args),
    )
    job.write_batch(df.filter("table_name = 'member_activity'"), 1)
    assert len(accessed_partitions) == 1


@pytest.mark.parametrize("in_place", [False, True])
def test_stream_interrupted_after_first_batch_resumes_on_restart(
    spark, sample_dir, folder, monkeypatch, in_place
):
    data_dir = sample_dir
    work_folder = folder / "work"
    original_write_batch = StatusTracker.write_batch
    if in_place:
        data_dir = folder.path
        history_df = read_input(spark, sample_dir, "sync_history")
        history_df.repartition(2).write.parquet(f"{data_dir}/sync_history.parquet")

    def fail_after_first_batch(job, batch_df, batch_id):
        assert batch_id == 0
        original_write_batch(job, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StatusTracker, "write_batch", fail_after_first_batch)
        stream_status_board(spark, data_dir, work_folder.path)
    status_df = stream_status_board(spark, data_dir, work_folder.path)
    assert_matches_sql(status_df, STATEMENTS["stream_status_board"], sample_dir)
    assert work_folder.exists("inbox") != in_place


def test_late_versions_do_not_restore_or_delete_rows(spark, service, folder):
    existing_rows = [(key, timestamp_at(0), 1, "own") for key in "abc"]
    service.destination.replace(
        create_df(spark, f"{ITEM_SCHEMA}, note string", *existing_rows)
    )
    job = RemovalFollower(folder, ITEMS, service.destination, service.journal)
    batches = [
        [(5, "a", 0), (6, "b", 6), (7, "c", 7)],
        [(1, "a", 1), (2, "b", None), (3, "c", 3)],
    ]
    for batch_id, versions in enumerate(batches):
        rows = [
            (timestamp_at(change_id), change_id, "shop", key, None, n)
            for change_id, key, n in versions
        ]
        batch_df = create_df(spark, f"arrived_at timestamp_ntz, {FEED_SCHEMA}", *rows)
        job.write_batch(job.transform(batch_df), batch_id)
        job.compact()
    destination_df = service.copied().select("id", "n", "note")
    assert sorted(destination_df.collect()) == [("b", 6, None), ("c", 7, "own")]
    assert service.journal.runs()[0].details == {"written": 2, "removed": 1}
