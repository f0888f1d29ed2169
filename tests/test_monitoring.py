"""Tests for status, retention and backoff against sequential reference implementations."""

from dataclasses import astuple
from random import Random

import pytest

from tablefollow.functions.backoff import Backoff, interval_after
from tablefollow.functions.times import utc_now
from tablefollow.monitoring.history import get_recent_history, apply_retention
from tablefollow.monitoring.jobs import due_tables
from tablefollow.monitoring.status import STATUS_SCHEMA, apply_runs, compute_health
from tablefollow.sources.schemas import SCHEMAS
from tablefollow.sync.state import Run, TableState
from tests.comparing import timestamp_at, to_multiset, create_df, get_physical_plan

# Backoff settings -> {empty poll count: expected interval in seconds}.
EXPECTED_INTERVALS = {
    Backoff(): {
        0: 30,
        1: 30,
        2: 30,
        3: 60,
        4: 120,
        5: 240,
        6: 480,
        7: 600,
        10**12: 600,
    },
    Backoff(backoff_multiplier=3): {3: 90, 4: 270, 5: 600},
    Backoff(backoff_multiplier=1): {10**12: 30},
    Backoff(no_data_threshold=5): {4: 30, 5: 30, 6: 60},
    Backoff(no_data_threshold=0): {0: 30, 1: 60, 2: 120},
    Backoff(poll_interval=900): {1: 900, 2: 600},
    Backoff(1, 0, 2, 2**31 - 1): {30: 2**30, 31: 2**31 - 1, 64: 2**31 - 1},
}


@pytest.fixture(scope="module")
def runs() -> list[tuple]:
    """Generate sync runs in chronological order, three per second."""
    rng = Random(0)
    error_rates = {"healthy": 0.0, "flaky": 0.5, "mostly broken": 0.9, "broken": 1.0}
    rows = []
    for run_id in range(300):
        table_name = rng.choice(sorted(error_rates))
        status = "error" if rng.random() < error_rates[table_name] else "success"
        outcome = (status, rng.choice([0, 0, 5]), rng.randrange(999), f"fault {run_id}")
        rows.append(
            (
                run_id,
                table_name,
                *outcome,
                timestamp_at(run_id // 3 - 1),
                timestamp_at(run_id // 3),
            )
        )
    return rows


def test_backoff_intervals_match_in_python_and_spark(spark):
    cases = [
        (backoff, *case)
        for backoff, intervals in EXPECTED_INTERVALS.items()
        for case in intervals.items()
    ]
    assert all(
        backoff.interval_after(polls) == seconds for backoff, polls, seconds in cases
    )
    schema = """poll_interval int, no_data_threshold int, backoff_multiplier int,
                max_poll_interval int, polls bigint, seconds int"""
    df = create_df(
        spark, schema, *((*astuple(backoff), *case) for backoff, *case in cases)
    )
    assert df.filter(interval_after("polls") == df.seconds).count() == len(cases)


def test_batch_status_matches_sequential_updates(spark, runs):
    states = {}
    for _, table_name, *outcome, started_at, completed_at in runs:
        state = states.get(table_name, TableState(table_name, last_sync_at=started_at))
        states[table_name] = state.after(Run(*outcome, started_at, completed_at, 1, {}))
    status_df = apply_runs(
        create_df(spark, STATUS_SCHEMA),
        create_df(spark, SCHEMAS["sync_history"], *runs),
    )
    expected = [
        [getattr(state, column) for column in status_df.columns]
        for state in states.values()
    ]
    assert to_multiset(status_df) == to_multiset(expected)


def test_retention_matches_pruning_after_every_success(spark, runs):
    retained_by_table = {}
    for run in runs:
        table_runs = [*retained_by_table.get(run[1], []), run]
        retained_by_table[run[1]] = (
            table_runs[-10:] if run[2] == "success" else table_runs
        )
    retained_df = apply_retention(create_df(spark, SCHEMAS["sync_history"], *runs))
    assert (
        to_multiset(retained_df)
        == to_multiset(sum(retained_by_table.values(), []))
        == to_multiset(apply_retention(retained_df))
    )


def test_retention_broadcasts_latest_successes_once(spark, folder, runs):
    create_df(spark, SCHEMAS["sync_history"], *runs).write.parquet(
        (folder / "runs").path
    )
    retained_df = apply_retention(spark.read.parquet((folder / "runs").path))
    retained_df.collect()
    assert (
        get_physical_plan(retained_df)
        .partition("== Initial Plan ==")[0]
        .count("BroadcastExchange")
        == 1
    )


def test_retention_handles_duplicate_runs_and_null_fields(spark):
    schema = (
        "run_id bigint, table_name string, status string, completed_at timestamp_ntz"
    )
    retained_rows = [
        (2, "a", None, timestamp_at(1)),
        (3, "a", "success", timestamp_at(2)),
        (5, None, "error", timestamp_at(0)),
    ]
    retained_rows += [(4, "a", "error", timestamp_at(3))] * 3
    dropped_rows = [
        (1, "a", "error", None),
        (6, "a", None, timestamp_at(4)),
        (7, None, "success", timestamp_at(1)),
    ]
    assert to_multiset(
        apply_retention(
            create_df(spark, schema, *retained_rows, *dropped_rows), limit=2
        )
    ) == to_multiset(retained_rows)
    assert apply_retention(create_df(spark, schema)).isEmpty()


def test_recent_history_filters_by_table_and_limits_before_shuffle(spark, runs):
    history_df = create_df(spark, SCHEMAS["sync_history"], *runs)
    recent_runs = get_recent_history(history_df, "flaky").orderBy("recency").collect()
    assert [row.run_id for row in recent_runs] == [
        run[0] for run in runs if run[1] == "flaky"
    ][:-11:-1]
    assert get_recent_history(history_df, "Flaky").isEmpty()
    assert "row_number(), 10, Partial" in get_physical_plan(
        get_recent_history(history_df)
    )


def test_consecutive_errors_mark_running_table_unhealthy(spark):
    schema = "table_name string, status string, consecutive_errors int"
    status_df = create_df(spark, schema, ("t", "running", 3))
    status_df = status_df.unionByName(
        create_df(spark, STATUS_SCHEMA, ("u",)), allowMissingColumns=True
    )
    health_df = compute_health(status_df).select(
        "table_name", "is_unhealthy", "healthy", "overall"
    )
    assert to_multiset(health_df) == to_multiset(
        [("t", True, 1, "degraded"), ("u", False, 1, "degraded")]
    )


def test_due_tables_defaults_to_current_time(spark, folder):
    tables = {
        "sync_config": ("t", "shop", "t", "t", 1, 3600),
        "sync_history": (1, "t", "success", 5, 1, None, utc_now(), utc_now()),
    }
    for name, row in tables.items():
        create_df(spark, SCHEMAS[name], row).write.parquet(
            f"{folder.path}/{name}.parquet"
        )
    assert due_tables(spark, folder.path).select("is_due").collect() == [(False,)]
