"""Tests for multi-table sync: restarts, crashes, and per-table filters."""

import json

import pytest

from tablefollow.audit.jobs import fleet_daily_checksums
from tablefollow.equivalent_sql import load_statements
from tablefollow.sources.schemas import SCHEMAS
from tablefollow.sources.table import Table
from tests.comparing import (
    assert_matches_sql,
    timestamp_at,
    create_df,
)

STATEMENTS = load_statements()


def source(spark, *payloads: str | None, table: str = "items"):
    rows = [
        (str(row_id), "shop", table, timestamp_at(0), payload)
        for row_id, payload in enumerate(payloads, 1)
    ]
    return create_df(spark, SCHEMAS["source_rows"], *rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_digests_match_if_and_only_if_row_sets_match(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    checksums_df = fleet_daily_checksums(spark, data_dir)
    counts_df = checksums_df.drop("source_digest", "dest_digest")
    assert_matches_sql(counts_df, STATEMENTS["daily_set_comparison"], data_dir)
    for row in checksums_df.collect():
        assert (row.source_digest == row.dest_digest) == row.is_equal
        assert len(row.source_digest or "") == (64 if row.source_count else 0)
