"""Tests for bulk loads: persisted side effects and rerun behavior."""

from dataclasses import replace
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from tablefollow.functions.fingerprints import row_fingerprint
from tablefollow.loads.consolidation import consolidate_sources
from tablefollow.loads.loader import ColumnLimits, IncompleteLoadError, Loader
from tablefollow.operators.keyset import Position
from tablefollow.plans.jobs import filtered_slice_export
from tablefollow.sources.dump import read_dump, write_dump
from tablefollow.sources.table import Table
from tests.comparing import timestamp_at, to_multiset, with_read_counter, create_df
from tests.service import ITEM_SCHEMA, ITEMS

FEED_SCHEMA = (
    f"change_id bigint, source_name string, arrived_at timestamp_ntz, {ITEM_SCHEMA}"
)


@pytest.fixture
def loader(service):
    return Loader(ITEMS, service.destination, service.journal)


def test_dump_round_trip_preserves_strings(spark, folder):
    tokens = [
        "",
        " ",
        "\\",
        "n",
        "N",
        "0",
        "/",
        '"',
        ",",
        "\n",
        "\r",
        "\0",
        "#",
        "\ufeff",
        "😀",
    ]
    texts = [
        None,
        "null",
        "x" * 100_000,
        *{"".join(parts) for parts in product(tokens, repeat=3)},
    ]
    schema = "head string, stamp timestamp_ntz, tail string"
    df = create_df(
        spark,
        schema,
        *((text, text and timestamp_at(0.000001) or None, text) for text in texts),
    )
    write_dump(df, folder / "dump")
    assert to_multiset(read_dump(folder / "dump", df.schema)) == to_multiset(df)


def test_incremental_sync_resumes_from_first_load_position(spark, service, loader):
    rows = [("a", timestamp_at(1), 1), ("b", None, 1), ("unwanted", timestamp_at(9), 0)]
    with pytest.raises(IncompleteLoadError):
        loader.first_load(create_df(spark, ITEM_SCHEMA, *rows), source_row_count=4)
    assert not service.destination.exists()

    loader.first_load(create_df(spark, ITEM_SCHEMA, *rows), source_row_count=3)
    assert service.syncer.position(ITEMS) == Position(timestamp_at(1), ("a",))
    service.offer(*rows, ("c", timestamp_at(2), 1))
    assert (service.syncer.drain(ITEMS), service.copied_ids()) == (1, ["a", "b", "c"])


def test_first_load_scans_snapshot_once(spark, service, loader):
    snapshot_df, read_counter = with_read_counter(
        create_df(
            spark, ITEM_SCHEMA, ("a", timestamp_at(1), 1), ("b", timestamp_at(2), 0)
        )
    )
    loader.first_load(snapshot_df, source_row_count=2)
    assert (service.copied_ids(), read_counter.value) == (["a"], 2)


def test_first_load_counts_null_key_duplicate_and_filtered_out_rows(
    spark, service, loader, folder
):
    expected_rows = [*[("twice", timestamp_at(1), 1)] * 2, ("", None, 1)]
    df = create_df(
        spark,
        ITEM_SCHEMA,
        *expected_rows,
        (None, timestamp_at(2), 1),
        ("unwanted", timestamp_at(3), 0),
        (),
    )
    write_dump(df, folder / "dump")
    loader.first_load(read_dump(folder / "dump", df.schema), source_row_count=6)
    assert to_multiset(service.copied()) == to_multiset(expected_rows)
    assert service.syncer.position(ITEMS) == Position(timestamp_at(1), ("twice",))


@pytest.mark.parametrize(
    "condition, row_count", [("n > 0", 0), ("n > 9", 2), ("1 = 0", 2)]
)
def test_first_load_validates_row_count_when_no_rows_match_filter(
    spark, service, condition, row_count
):
    loader = Loader(
        replace(ITEMS, filters=(condition,)), service.destination, service.journal
    )
    snapshot_df = create_df(
        spark, ITEM_SCHEMA, *[("a", timestamp_at(1), 1)] * row_count
    )
    with pytest.raises(IncompleteLoadError, match=f"{row_count} rows offered"):
        loader.first_load(snapshot_df, row_count + 1)
    assert not service.destination.exists()
    loader.first_load(snapshot_df, row_count)
    assert (service.copied_ids(), service.syncer.position(ITEMS)) == ([], ITEMS.start)


def test_malformed_record_fails_first_load_only_if_it_matches_filter(
    spark, service, loader, folder
):
    def create_malformed_dump(n: int):
        # The malformed timestamp is synthetic test data.
        csv_text = f"id,updated_at,n\na,2026-07-11 00:00:00.000000,1\nb,no time,{n}\n"
        (folder / f"dump{n}").create_text("items.csv", csv_text)
        return read_dump(folder / f"dump{n}", create_df(spark, ITEM_SCHEMA).schema)

    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        loader.first_load(create_malformed_dump(n=1), source_row_count=2)
    assert not service.destination.exists()
    loader.first_load(create_malformed_dump(n=0), source_row_count=2)
    assert service.copied_ids() == ["a"]


def test_incomplete_load_leaves_table_and_position_unchanged(spark, service, loader):
    loader.first_load(
        create_df(spark, ITEM_SCHEMA, ("a", timestamp_at(1), 1)), source_row_count=1
    )
    with pytest.raises(IncompleteLoadError):
        loader.first_load(
            create_df(spark, ITEM_SCHEMA, ("b", timestamp_at(2), 1)), source_row_count=2
        )
    assert (service.copied_ids(), service.destination.unused_folders()) == (["a"], [])
    assert service.syncer.position(ITEMS) == Position(timestamp_at(1), ("a",))
    assert service.journal.state().status == "error"


def test_repair_archives_removed_rows_and_is_idempotent(spark, service, loader, folder):
    existing_rows = [
        ("same", None, 1, "x"),
        ("stale", timestamp_at(0), 1, "y"),
        ("gone", timestamp_at(0), 1, "z"),
    ]
    service.destination.replace(
        create_df(spark, f"{ITEM_SCHEMA}, note string", *existing_rows)
    )
    source_df = create_df(
        spark,
        ITEM_SCHEMA,
        ("same", None, 1),
        ("stale", timestamp_at(0), 2),
        ("new", None, 1),
    )
    archive_table = Table(folder / "removed")
    for _ in range(2):
        loader.repair(source_df, archive_table)
    assert [run.details for run in service.journal.runs()] == [
        {"inserted": 1, "updated": 1, "removed": 1},
        {"inserted": 0, "updated": 0, "removed": 0},
    ]
    assert to_multiset(archive_table.read()) == to_multiset(existing_rows[2:])
    assert to_multiset(service.copied().select("id", "note", "outcome")) == to_multiset(
        [("same", "x", "kept"), ("stale", "y", "kept"), ("new", None, "kept")]
    )


def test_invalid_version_is_quarantined_intact_and_valid_version_is_loaded(
    spark, service, loader, folder
):
    versions = [
        (1, "s", timestamp_at(0), "a", timestamp_at(0), 1),
        *[(2, "s", timestamp_at(1), "a", timestamp_at(1), None)] * 2,
    ]
    quarantine_table = Table(folder / "quarantine")
    feed_df = create_df(spark, FEED_SCHEMA, *versions)
    loader.load_checked(feed_df, ColumnLimits(required=["n"]), quarantine_table)
    assert to_multiset(service.copied()) == to_multiset([("a", timestamp_at(0), 1)])
    assert to_multiset(quarantine_table.read()) == to_multiset([(*versions[1], ["n"])])
    assert service.journal.runs()[0].details == {"loaded": 1, "quarantined": 1}


def test_consolidation_tracks_position_per_source(spark, folder):
    destination_table = Table(folder / "items")
    runs_table = Table(folder / "runs")
    initial_rows = [
        (1, "ahead", timestamp_at(0), "a", timestamp_at(9), 1),
        (2, "behind", timestamp_at(0), "b", timestamp_at(1), 1),
    ]
    new_rows = [
        (3, "ahead", timestamp_at(1), "c", timestamp_at(5), 1),
        (4, "behind", timestamp_at(1), "d", timestamp_at(5), 1),
    ]
    for feed_rows in (initial_rows, initial_rows + new_rows):
        consolidate_sources(
            create_df(spark, FEED_SCHEMA, *feed_rows),
            ITEMS,
            destination_table,
            runs_table,
        )
    assert sorted(row.id for row in destination_table.read().collect()) == [
        "a",
        "b",
        "d",
    ]
    assert to_multiset(
        runs_table.last_added().select("source_name", "rows_synced", "position")
    ) == to_multiset(
        [("ahead", 0, (timestamp_at(9), "a")), ("behind", 1, (timestamp_at(5), "d"))]
    )


def test_export_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_multiset(filtered_slice_export(spark, awkward_dir, str(tmp_path)))
    second_result = to_multiset(
        filtered_slice_export(spark, awkward_dir, str(tmp_path))
    )
    assert first_result == second_result


def test_fingerprints_distinguish_null_positions_and_field_boundaries(spark):
    strings = [None, "", "a", "aa"]
    arrays = [None, [], [None], ["a"], ["a", None], [None, "a"]]
    df = create_df(
        spark, "x string, y string, z array<string>", *product(strings, strings, arrays)
    )
    assert df.select(row_fingerprint(df.schema, df.columns)).distinct().count() == 96
