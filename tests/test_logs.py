"""Tests for persisted log job outputs not covered by the SQL equivalence tests."""

import json

import pytest

from tablefollow.equivalent_sql import load_statements
from tablefollow.logs import jobs
from tablefollow.sources.inputs import read_input
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.sources.table import Table
from tests.comparing import assert_matches_sql, to_multiset


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exported_events_are_single_json_lines_matching_run_values(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exported_df = jobs.event_log_export(spark, data_dir)
    assert_matches_sql(
        exported_df.drop("json_line"), load_statements()["exported_events"], data_dir
    )
    for row in exported_df.collect():
        (line,) = row.json_line.splitlines()
        event = json.loads(line)
        assert (event["table"], event.get("error")) == (row.table_name, row.error_text)
        assert row.event_at.isoformat().startswith(event["timestamp"])


def test_log_parse_partitions_events_by_date_and_quarantines_malformed_lines(
    spark, awkward_dir, folder
):
    parsed_df = jobs.log_parse(spark, awkward_dir, folder.path)
    events_table = PartitionedTable(folder / "events", "event_date")
    assert to_multiset(events_table.read().drop("event_date")) == to_multiset(
        parsed_df.filter("line_kind = 'event'").drop("line_kind")
    )
    assert "2026-08-16" in events_table.folders()
    raw_df = (
        read_input(spark, awkward_dir, "sync_log")
        .select("line_id", "log_line")
        .distinct()
    )
    malformed_df = raw_df.join(
        parsed_df.filter("line_kind = 'broken'"), "line_id", "left_semi"
    )
    assert to_multiset(Table(folder / "quarantine").read()) == to_multiset(malformed_df)


def test_reloading_same_log_lines_appends_no_rows(spark, awkward_dir, folder):
    appended_counts = [
        jobs.run_records_from_log(spark, awkward_dir, folder.path).count()
        for _ in range(2)
    ]
    assert appended_counts[0] > 0 == appended_counts[1]
    run_ids_df = Table(folder / "sync_history").read().select("run_id").distinct()
    assert (
        run_ids_df.count()
        == read_input(spark, awkward_dir, "sync_history").count() + appended_counts[0]
    )


def test_resolved_positions_are_persisted_to_sync_config(spark, awkward_dir, folder):
    positions_df = jobs.positions_from_log(spark, awkward_dir, folder.path)
    config_df = Table(folder / "sync_config").read()
    assert config_df.columns == read_input(spark, awkward_dir, "sync_config").columns
    assert to_multiset(
        config_df.select("table_name", "last_synced_at", "last_record_id")
    ) == to_multiset(positions_df.select("table_name", "last_ts", "last_id"))
