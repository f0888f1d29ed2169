"""Test approximations against exact results and evaluate models on held-out runs."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from tablefollow import snapshots
from tablefollow.audit import jobs as audit
from tablefollow.audit.feed import dominant_keys
from tablefollow.equivalent_sql import load_statements
from tablefollow.monitoring import jobs as monitoring
from tablefollow.monitoring.forecasts import predict_failure_risks
from tablefollow.plans.jobs import approx_split_points
from tablefollow.plans.pages import compute_split_points
from tests.comparing import timestamp_at, connect_duckdb, create_df

STATEMENTS = load_statements()
RUN_SCHEMA = """run_id bigint, table_name string, status string, completed_at timestamp_ntz,
                error_message string"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_quantiles(row, sorted_values: list[int], rank_error: float) -> None:
    tolerance = rank_error * len(sorted_values) + 1
    for quantile, estimate in (
        (0.5, row.p50_ms),
        (0.95, row.p95_ms),
        (0.99, row.p99_ms),
    ):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )
    assert row.p50_ms <= row.p95_ms <= row.p99_ms <= row.max_ms == sorted_values[-1]


def test_duration_percentiles(spark, data_dir):
    sql = """SELECT table_name, list(duration_ms ORDER BY duration_ms) FROM sync_history
             WHERE status = 'success' AND rows_synced > 0 AND duration_ms IS NOT NULL GROUP BY 1"""
    durations = dict(exact(data_dir, sql))
    rows = monitoring.approx_duration_percentiles(spark, data_dir).collect()
    assert {row[0]: row.run_count for row in rows} == {
        k: len(v) for k, v in durations.items()
    }
    for row in rows:
        assert_quantiles(row, durations[row.table_name], 0.001)


def test_arrival_delays(spark, data_dir):
    sql = f"""SELECT source_name,
                     list_sort(list(greatest(date_sub('millisecond', updated_at, arrived_at), 0)))
              FROM ({STATEMENTS["feed_versions"]}) WHERE updated_at IS NOT NULL GROUP BY 1"""
    delays = dict(exact(data_dir, sql))
    rows = audit.approx_arrival_delay(spark, data_dir).collect()
    assert {row[0]: row.version_count for row in rows} == {
        k: len(v) for k, v in delays.items()
    }
    for row in rows:
        assert row.over_poll_count == sum(
            delay > 30_000 for delay in delays[row.source_name]
        )
        assert_quantiles(row, delays[row.source_name], 0.0002)


def test_changed_keys(spark, data_dir):
    sql = "SELECT source_name, arrived_at::DATE, list(id) FROM booth_voter_feed GROUP BY 1, 2"
    daily_keys = {(source, day): keys for source, day, keys in exact(data_dir, sql)}
    rows = audit.approx_changed_keys(spark, data_dir).collect()
    assert {row[:2]: row.delivered_rows for row in rows} == {
        k: len(v) for k, v in daily_keys.items()
    }
    for source, day, _, daily_count, cumulative_count in rows:
        cumulative_keys = set().union(
            *(v for (s, d), v in daily_keys.items() if s == source and d <= day)
        )
        assert daily_count == pytest.approx(
            len(set(daily_keys[source, day])), rel=0.03, abs=2
        )
        assert cumulative_count == pytest.approx(len(cumulative_keys), rel=0.03, abs=2)


def test_finds_clustered_and_scattered_heavy_hitters(spark):
    key_expr = "CASE WHEN id < 1001 THEN 'early' WHEN id % 97 = 0 THEN 'spread' ELSE string(id) END"
    result_df = dominant_keys(
        spark.range(100_000).selectExpr(f"{key_expr} AS name"), "name", 0.01
    )
    assert sorted(result_df.collect()) == [
        ("early", 1001, 100_000),
        ("spread", 1020, 100_000),
    ]


def test_split_points_are_exact_for_small_backlog(spark, data_dir):
    sql = f"SELECT updated_at, id FROM ({STATEMENTS['voter_backlog']}) ORDER BY ALL"
    backlog = exact(data_dir, sql)
    ranks = {
        split_no: math.ceil(len(backlog) * split_no / 16) for split_no in range(1, 16)
    }
    expected = [
        (split_no, *backlog[rank - 1], rank, len(backlog))
        for split_no, rank in ranks.items()
    ]
    assert sorted(approx_split_points(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("size", [0, 1, 1_000_000])
def test_split_points_partition_rows_with_identical_timestamps(spark, size):
    backlog_df = spark.range(size).selectExpr("TIMESTAMP_NTZ '2026-07-24' AS ts", "id")
    splits = sorted(compute_split_points(backlog_df, "ts", "id", 16).collect())
    assert [split.split_no for split in splits] == (list(range(1, 16)) if size else [])
    for split in splits:
        assert split.rows_up_to == split.split_id + 1
        assert abs(split.rows_up_to - size * split.split_no / 16) <= 0.01 * size + 1


def test_sampled_drift(spark, data_dir):
    aggregates = "sum(wanted_rows), sum(missing_rows), sum(different_rows)"
    sql = f"SELECT {aggregates} FROM ({STATEMENTS['booth_reconciliation']})"
    ((expected_count, missing_count, mismatch_count),) = exact(data_dir, sql)
    (row,) = audit.sampled_drift_estimate(spark, data_dir).collect()
    assert row.wanted_rows == expected_count
    assert (
        abs(row.sampled_rows - expected_count / 10)
        <= 1.5 * math.sqrt(expected_count) + 1
    )
    expected_rates = pytest.approx(
        (missing_count / expected_count, mismatch_count / expected_count),
        abs=2.5 / row.sampled_rows**0.5,
    )
    assert (row.missing_share, row.different_share) == expected_rates


def test_failure_risk_outperforms_base_rate(spark, sample_dir):
    sql = """SELECT avg((status <> 'success')::INT) FILTER (completed_at < '2026-08-03'),
                    count(*) FILTER (completed_at >= '2026-08-03') FROM sync_history"""
    ((base_rate, holdout_count),) = exact(sample_dir, sql)
    rows = snapshots.learn_failure_risk(spark, sample_dir).collect()
    assert len(rows) == holdout_count and all(0 < row.risk < 1 for row in rows)
    model_error = sum((row.risk - row.is_error) ** 2 for row in rows)
    assert model_error <= 0.9 * sum((base_rate - row.is_error) ** 2 for row in rows)


def test_failure_risk_distinguishes_transient_from_persistent_errors(spark):
    # Synthetic faults: a lock clears on the next run, while a missing column usually persists.
    rng, runs, fault = Random(0), [], None
    for run_id in range(6000):
        if fault != "no column" or rng.random() < 0.1:
            fault = None if fault else rng.choice(["lock", "no column", *[None] * 8])
        message = fault and f"{fault} {run_id}"
        runs.append(
            (
                run_id,
                "t",
                "error" if fault else "success",
                timestamp_at(run_id // 2),
                message,
            )
        )
    expected_risks = {"loc": 0.0, "no ": 0.9, "": 0.2}
    rows = predict_failure_risks(
        create_df(spark, RUN_SCHEMA, *runs), timestamp_at(2500)
    ).collect()
    abs_errors = [
        abs(row.risk - expected_risks[(runs[row.run_id - 1][4] or "")[:3]])
        for row in rows
    ]
    assert len(abs_errors) == 1000 and max(abs_errors) < 0.1


def test_failure_risk_has_no_leakage_from_current_or_future_runs(spark, as_if_large):
    rng = Random(0)
    runs = [
        (n, f"t{n % 3}", rng.choice(["success", "error"]), timestamp_at(n))
        for n in range(200)
    ]
    modified_runs = [
        (*run[:2], "error", run[3]) if run[0] >= 150 else run for run in runs
    ]
    original_risks, modified_risks = (
        {
            row.run_id: row.risk
            for row in predict_failure_risks(runs_df, timestamp_at(100)).collect()
        }
        for runs_df in (
            create_df(spark, RUN_SCHEMA, *runs),
            create_df(spark, RUN_SCHEMA, *modified_runs),
        )
    )
    assert original_risks != modified_risks
    assert all(
        original_risks[run_id] == modified_risks[run_id] for run_id in range(100, 153)
    )


def test_failure_risk_defaults_to_half_without_training_data(spark):
    runs_df = create_df(spark, RUN_SCHEMA, (1, "t", "error", timestamp_at(0)))
    assert (
        predict_failure_risks(runs_df, timestamp_at(0) - timedelta(days=1)).first().risk
        == 0.5
    )
