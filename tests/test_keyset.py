"""Tests for keyset pagination: positions, page boundaries, and coverage without gaps or overlap."""

import re

import pytest

from tablefollow.config.settings import VERIFIED_VOTERS
from tablefollow.operators import keyset
from tablefollow.operators.keyset import (
    Position,
    get_first_page,
    last_position,
    find_page_end,
    rows_after,
)
from tablefollow.sources.connections import ParquetSource
from tablefollow.sources.inputs import read_input
from tests.comparing import (
    timestamp_at,
    with_read_counter,
    create_df,
    get_physical_plan,
)

ORDER = ["ts", "id"]


def ids(df) -> list:
    return [row.id for row in df.orderBy(ORDER).collect()]


def test_rows_after_breaks_ties_by_key_and_excludes_null_watermarks(spark):
    rows = [
        (timestamp_at(0), "z"),
        (timestamp_at(1), "B"),
        (timestamp_at(1), "C"),
        (timestamp_at(1), "a"),
        (timestamp_at(2), "A"),
        (None, "zz"),
    ]
    df = create_df(spark, "ts timestamp_ntz, id string", *rows)
    assert ids(rows_after(df, ORDER, Position(timestamp_at(1), ("B",)))) == [
        "C",
        "a",
        "A",
    ]


def test_numeric_keys_compare_numerically(spark):
    df = create_df(
        spark,
        "ts timestamp_ntz, id bigint",
        (timestamp_at(0), 9),
        (timestamp_at(0), 10),
        (timestamp_at(0), 100),
    )
    assert ids(rows_after(df, ORDER, Position(timestamp_at(0), ("9",)))) == [10, 100]


def test_position_preserves_microseconds_and_composite_key(spark):
    rows = [
        (timestamp_at(0.000001), 2**63 - 1, "x,y"),
        (timestamp_at(0.000001), 5, "z"),
        (None, 2**63 - 1, "zz"),
    ]
    df = create_df(spark, "ts timestamp_ntz, id bigint, part string", *rows)
    position = Position.from_text(df.agg(last_position(df.columns)).first()[0])
    assert position == Position(timestamp_at(0.000001), (str(2**63 - 1), "x,y"))
    assert Position.from_text(position.to_text()) == position
    assert rows_after(df, df.columns, position).isEmpty()


@pytest.mark.parametrize("large", [False, True])
def test_pages_have_no_gaps_or_overlap_with_tied_watermarks(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(timestamp_at(0 if n < 900 else n), n) for n in range(1000)]
    df = create_df(spark, "ts timestamp_ntz, id int", *rows)
    position = None
    pages = []
    backlog_df = df
    while position := find_page_end(backlog_df, ORDER, 370):
        pages.append(ids(get_first_page(backlog_df, ORDER, 370)))
        backlog_df = rows_after(df, ORDER, position)
    assert pages == [list(range(0, 370)), list(range(370, 740)), list(range(740, 1000))]


def test_page_boundary_does_not_split_rows_with_same_watermark_and_key(spark):
    df = create_df(
        spark,
        "ts timestamp_ntz, id int",
        (timestamp_at(0), 1),
        (timestamp_at(0), 2),
        (timestamp_at(0), 2),
        (timestamp_at(0), 3),
    )
    assert ids(get_first_page(df, ORDER, 2)) == [1, 2, 2]


def test_large_page_boundary_is_found_in_two_scans(spark, as_if_large):
    df = create_df(
        spark,
        "ts timestamp_ntz, id int",
        *((timestamp_at(60 * n), n) for n in range(300)),
    )
    backlog_df, read_counter = with_read_counter(df)
    assert find_page_end(backlog_df, ORDER, 100) == Position(
        timestamp_at(60 * 99), ("99",)
    )
    assert read_counter.value == 2 * 300


@pytest.mark.parametrize(
    "kind, start",
    [
        ("timestamp_ntz", "TIMESTAMP_NTZ '2026-03-08 01:00:00'"),
        ("timestamp", "TIMESTAMP '2026-11-01 00:00:00'"),
        ("date", "TIMESTAMP_NTZ '1969-12-31 22:00:00'"),
    ],
)
def test_large_page_boundaries_match_full_sort(spark, as_if_large, kind, start):
    # Cover nulls, duplicates and a skewed hour around DST transitions and the Unix epoch.
    rows = [
        (None, "a"),
        (None, "b"),
        (0, None),
        (0, ""),
        (50, "z"),
        (90, "y"),
        (90, "y"),
    ]
    rows += [
        *((130, key) for key in "abcdefghijk"),
        (170, "a"),
        (180, None),
        (240, "a"),
    ]
    df = create_df(spark, "minutes int, id string", *rows).selectExpr(
        f"CAST({start} + make_dt_interval(0, 0, minutes) AS {kind}) AS ts", "id"
    )
    for page_size in (1, 3, 5, 6, 9, 20, 22):
        last_row_df = df.orderBy(ORDER).offset(min(page_size, len(rows)) - 1).limit(1)
        expected = last_row_df.agg(last_position(ORDER)).first()[0]
        assert find_page_end(df, ORDER, page_size) == Position.from_text(expected)
    assert find_page_end(df.limit(0), ORDER, 3) is None


def test_page_can_span_more_than_max_hours(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(keyset, "MAX_HOURS", 3)
    df = create_df(
        spark,
        "ts timestamp_ntz, id int",
        *((timestamp_at(3600 * n), n) for n in range(9)),
    )
    assert [find_page_end(df, ORDER, page_size).id for page_size in (3, 7, 10)] == [
        "2",
        "6",
        "8",
    ]


def test_source_prunes_date_partitions_before_position(spark, folder):
    df = create_df(
        spark,
        "ts timestamp_ntz, id int",
        *((timestamp_at(day * 86_400), day) for day in range(3)),
    )
    dated_df = df.selectExpr("*", "date(ts) AS day")
    dated_df.write.parquet((folder / "t.parquet").path, partitionBy="day")
    recent_df = ParquetSource(spark, folder.path, ["t"], {"t": "day"}).read(
        "t", timestamp_at(86_401)
    )
    assert ids(recent_df) == [1, 2]
    assert re.search(
        r"PartitionFilters: .* >= 2026-07-12", get_physical_plan(recent_df)
    )


def test_backlog_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    backlog_df = VERIFIED_VOTERS.backlog(read_input(spark, sample_dir, "booth_voter"))
    plan = get_physical_plan(backlog_df.select("id"))
    assert "EqualTo(sir_verified,1)" in plan
    assert "Or(GreaterThan(updated_at,2026-07-10T00:00),And(EqualTo(updated_at" in plan
    assert (
        "ReadSchema: struct<id:string,sir_verified:tinyint,updated_at:timestamp_ntz>"
        in plan
    )
