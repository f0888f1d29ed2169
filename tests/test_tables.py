"""Tests for table storage: atomic writes, merge-on-read upserts and daily partitions."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablefollow.operators.merge import IS_REMOVAL, WRITE_NO
from tablefollow.sources.files import Folder, to_folder_name
from tablefollow.sources.journal import Journal
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.sources.table import Table
from tablefollow.workspace import materialize, removing_intermediates, get_shared_folder
from tests.comparing import to_multiset, create_df

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, folder):
    """Return a 2,000-row table, large relative to an upsert of a few rows."""
    base_table = Table(folder / "table")
    base_table.replace(
        spark.range(2000, numPartitions=1).selectExpr("id", "md5(string(id)) AS value")
    )
    return base_table


def test_small_upsert_preserves_base_files_and_reader_snapshots(spark, table):
    snapshot_df = table.read()
    base = table.version().base
    table.upsert(create_df(spark, SCHEMA, (1, None), (-1, "new")), ["id"])
    assert table.version().base == base
    assert to_multiset(table.read().filter("abs(id) = 1")) == to_multiset(
        [(1, None), (-1, "new")]
    )
    assert (snapshot_df.count(), table.read().count()) == (2000, 2001)


def test_large_upsert_is_merged_into_base_only_by_compaction(spark, table):
    base = table.version().base
    table.upsert(
        spark.range(1000, 3000).selectExpr("id", "sha1(string(id)) AS value"), ["id"]
    )
    assert table.version().base == base
    length_counts_df = (
        spark.read.parquet(*table.compact()).groupBy(F.length("value")).count()
    )
    assert dict(length_counts_df.collect()) == {32: 1000, 40: 2000}
    assert len(table.unused_folders()) == 2


def test_repeated_upserts_match_dict_updates(spark, table):
    rng = Random(0)
    expected = dict(table.read().collect())
    for step in range(9):
        changes = {
            key: rng.choice([None, f"v{step}"]) for key in rng.sample(range(-4, 4), 3)
        }
        table.upsert(create_df(spark, SCHEMA, *changes.items()).coalesce(1), ["id"])
        expected |= changes
    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert table.compact() == table.version().folders
    assert to_multiset(table.read()) == to_multiset(expected.items())


def test_compaction_preserves_concurrent_upsert(spark, table, monkeypatch):
    table.upsert(create_df(spark, SCHEMA, (1, "early"), (2, "early")), ["id"])
    original_read = table.read

    def read_with_concurrent_upsert(version):
        Table(table.folder).upsert(create_df(spark, SCHEMA, (2, "late")), ["id"])
        return original_read(version)

    monkeypatch.setattr(table, "read", read_with_concurrent_upsert)
    table.compact()
    assert to_multiset(original_read().filter("id IN (1, 2)")) == to_multiset(
        [(1, "early"), (2, "late")]
    )
    assert len(table.version().folders) == 2


def test_upsert_applies_defaults_only_on_insert(spark, folder):
    table = Table(folder)
    table.replace(create_df(spark, SCHEMA, (0, None)))
    for max_id, value in ((1, "first"), (2, "second")):
        table.upsert(spark.range(max_id + 1), ["id"], defaults={"value": F.lit(value)})
    assert dict(table.read().collect()) == {0: None, 1: "first", 2: "second"}


def test_reinserting_deleted_row_does_not_restore_old_values(spark, folder):
    table = Table(folder)
    changes_schema = f"id bigint, {IS_REMOVAL} boolean"
    table.replace(create_df(spark, SCHEMA, (1, "own"), (2, "own"), (3, "own")))
    table.upsert(
        create_df(spark, changes_schema, (1, True), (2, True), (3, False)), ["id"]
    )
    table.upsert(create_df(spark, changes_schema, (2, False)), ["id"])
    assert dict(table.read().collect()) == {2: None, 3: "own"}


def test_upsert_supports_schema_evolution(spark, table):
    table.upsert(create_df(spark, SCHEMA, (1, "one")), ["id"])
    table.upsert(create_df(spark, "id int, extra int", (1, 10), (-1, 20)), ["id"])
    assert to_multiset(table.read().filter("abs(id) = 1")) == to_multiset(
        [(1, "one", 10), (-1, None, 20)]
    )


def test_upsert_keeps_highest_version_unless_ordered_by_write_number(spark, folder):
    table = Table(folder)
    schema = "id int, version int"
    table.upsert(create_df(spark, schema, (1, 5), (2, 5)), ["id"], ["version"])
    table.compact()
    table.upsert(create_df(spark, schema, (1, 4), (2, 6)), ["id"], ["version"])
    assert dict(table.read().collect()) == {1: 5, 2: 6}
    table.upsert(
        create_df(spark, schema, (1, 1), (1, 2)), ["id"], [WRITE_NO, "version"]
    )
    assert to_multiset(table.read()) == to_multiset([(1, 2), (2, 6)])


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda table, df: table.upsert(df, ["id"])]
)
def test_partial_write_is_not_visible_to_readers(spark, table, write):
    initial_version = table.version()
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('broken'), 'x') AS value"
    )
    with pytest.raises(PySparkException, match="broken"):
        write(table, failing_df)
    assert table.version() == initial_version
    assert table.read().filter("value = 'x'").isEmpty()


def test_rewrite_fails_on_conflict_and_preserves_concurrent_write(spark, table):
    def truncate_with_concurrent_append(df):
        Table(table.folder).append(create_df(spark, SCHEMA, (-1, "theirs")))
        return df.limit(0)

    with pytest.raises(FileExistsError):
        table.rewrite(truncate_with_concurrent_append)
    assert table.read().count() == 2001


def test_empty_upsert_is_a_no_op(spark, table):
    initial_version = table.version()
    assert table.upsert(create_df(spark, SCHEMA), ["id"]).rows().isEmpty()
    assert (table.version(), table.unused_folders()) == (initial_version, [])


def test_rows_per_file_are_limited(spark, folder):
    table = Table(folder)
    table.replace(spark.range(250, numPartitions=1), rows_per_file=100)
    file_row_counts = table.read().groupBy(F.input_file_name()).count().collect()
    assert sorted(row["count"] for row in file_row_counts) == [50, 100, 100]


def test_table_copy_is_independent_of_source_files(spark, folder):
    source_folder = folder.new_folder()
    spark.range(3).write.parquet(source_folder.path)
    source_files = source_folder.names()
    table_copy = Table(folder / "copy").create(spark.range(1).schema, source_folder)
    table_copy.upsert(spark.range(2, 10), ["id"])
    assert source_folder.names() == source_files
    source_folder.remove()
    assert table_copy.read().count() == 10


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_journal_rejects_duplicate_entry_number(folder, monkeypatch, through_hadoop):
    if through_hadoop:
        monkeypatch.setattr(Folder, "_local_path", None)
    first_writer = Journal(folder / "journal")
    second_writer = Journal(folder / "journal")
    first_writer.add(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.add(1, {"by": "second"})
    assert (second_writer.last_number(), second_writer.read(1)) == (1, {"by": "first"})
    assert (folder / "journal").names() == ["000000000001.json"]


def test_table_folder_names_are_unique_and_path_safe():
    table_names = [
        "a",
        "A",
        "a ",
        "../a",
        "..",
        "",
        "_a",
        "a/b",
        "a-b",
        "*",
        "é",
        "x" * 300,
    ]
    folder_names = [to_folder_name(name) for name in table_names]
    assert len({name.lower() for name in folder_names}) == len(table_names)
    assert all(
        name[0].isalnum() and name.replace("-", "").isalnum() for name in folder_names
    )


def test_partitioned_upsert_moves_rows_and_skips_unaffected_partitions(spark, folder):
    days = [date(2026, 7, day) for day in (1, 2, 3, 4)]
    schema = "id int, n int, day date"
    table = PartitionedTable(folder, "day")
    table.replace(
        create_df(
            spark, schema, (1, 0, days[0]), (2, 0, days[1]), (3, 0, days[2]), (4, 0)
        )
    )
    partitions_before = table.folders()
    changes_df = create_df(spark, schema, (1, 1, days[1]), (5, 1, days[3]))
    assert sorted(table.upsert(changes_df, ["id"])) == [days[0], days[1], days[3]]
    table.upsert(changes_df, ["id"])

    partitions_after = table.folders()
    assert "2026-07-01" not in partitions_after
    assert partitions_after["2026-07-03"] == partitions_before["2026-07-03"]
    assert to_multiset(table.read()) == to_multiset(
        [
            (1, 1, days[1]),
            (2, 0, days[1]),
            (3, 0, days[2]),
            (4, 0, None),
            (5, 1, days[3]),
        ]
    )


def test_intermediates_are_removed_from_shared_folder_on_context_exit(spark):
    retained_df = materialize(spark.range(3))
    with removing_intermediates():
        file_path = materialize(spark.range(3)).inputFiles()[0]
        intermediate_folder = get_shared_folder(spark) / Path(file_path).parent.name
        assert intermediate_folder.exists()
    assert not intermediate_folder.exists()
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_shared_folder_is_optional_only_in_local_mode(master):
    session = Mock()
    session.conf.get.return_value = None
    context = session.sparkContext
    context.master, context.getCheckpointDir.return_value = master, None
    with nullcontext() if master == "local[2]" else pytest.raises(RuntimeError):
        get_shared_folder(session)
    assert context.setCheckpointDir.called == (master == "local[2]")
