"""Tests for syncing between relational databases, using embedded Derby in the test JVM."""

from dataclasses import replace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tablefollow.config.rules import SettingsError
from tablefollow.operators.keyset import Position
from tablefollow.sources.connections import Connections
from tablefollow.sources.database import Database
from tablefollow.sources.dialects import dialect_of
from tablefollow.sync.control import ControlStore
from tablefollow.sync.syncer import Syncer
from tablefollow.workspace import materialize
from tests.comparing import timestamp_at, to_multiset, create_df, get_physical_plan
from tests.service import ITEM_SCHEMA, ITEMS

COLUMNS = (
    '"id" VARCHAR(20) PRIMARY KEY, "updated_at" TIMESTAMP, "n" INT, "note" VARCHAR(20)'
)
SCHEMA = f"{ITEM_SCHEMA}, note string"


def create_database(spark, columns_ddl: str, **options) -> Database:
    database = Database(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", **options
    )
    with database.transaction() as transaction:
        transaction.execute(f'CREATE TABLE "items" ({columns_ddl})')
    return database


@pytest.fixture
def source(spark):
    return create_database(spark, COLUMNS, rows_per_connection=10)


@pytest.fixture
def destination(spark):
    return create_database(spark, f'{COLUMNS}, CHECK ("n" < 100)')


@pytest.fixture
def syncer(source, destination, folder):
    return Syncer(lambda _: source, destination, ControlStore(folder), retry_seconds=0)


def test_upserts_pages_and_stores_position_in_destination(
    spark, source, destination, syncer, folder
):
    source_rows = [(key, timestamp_at(0.000007), 1) for key in ("a", "b", "c'")]
    source.append("items", create_df(spark, ITEM_SCHEMA, *source_rows))
    existing_rows = [("a", timestamp_at(9), 9, "kept"), ("z", None, 9, "own")]
    destination.append("items", create_df(spark, SCHEMA, *existing_rows))
    assert list(syncer.drain_by_pages(ITEMS)) == [2, 1, 0]
    assert to_multiset(destination.read("items")) == to_multiset(
        [
            ("a", timestamp_at(0.000007), 1, "kept"),
            ("b", timestamp_at(0.000007), 1, None),
            ("c'", timestamp_at(0.000007), 1, None),
            ("z", None, 9, "own"),
        ]
    )
    other_syncer = Syncer(lambda _: source, destination, ControlStore(folder / "new"))
    assert other_syncer.position(ITEMS) == Position(timestamp_at(0.000007), ("c'",))


def test_upsert_overwrites_string_with_null(spark, source, destination, syncer):
    source.append("items", create_df(spark, ITEM_SCHEMA, ("a", timestamp_at(0), 1)))
    destination.append(
        "items", create_df(spark, SCHEMA, ("a", timestamp_at(0), 1, "old"))
    )
    syncer.drain(replace(ITEMS, columns=(*ITEMS.columns, "note")))
    assert destination.read("items").first().note is None


@pytest.mark.parametrize("values", [(1, 100), (100, 1)])
def test_constraint_violation_rolls_back_all_rows_and_position(
    spark, source, destination, syncer, values
):
    source_rows = [
        ("a", timestamp_at(0), values[0]),
        ("b", timestamp_at(1), values[1]),
        ("held", timestamp_at(2), 2),
    ]
    source.append("items", create_df(spark, ITEM_SCHEMA, *source_rows).coalesce(1))
    destination.append("items", create_df(spark, ITEM_SCHEMA, ("held", None, 1)))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        syncer.drain(ITEMS)
    assert destination.read("items").collect() == [("held", None, 1, None)]
    assert destination.stored_position(ITEMS) is None
    with destination.transaction() as transaction:
        tables = transaction.execute(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
    assert sorted(tables) == ["items", "sync_position"]


def test_duplicate_staged_rows_from_task_rerun_trigger_one_retry(
    spark, source, destination, syncer, monkeypatch
):
    source.append("items", create_df(spark, ITEM_SCHEMA, ("a", timestamp_at(0), 1)))
    original_append = destination.append
    repeat_counts = iter([2, 1])

    def append_repeatedly(table, df):
        for _ in range(next(repeat_counts)):
            original_append(table, df)

    monkeypatch.setattr(destination, "append", append_repeatedly)
    assert syncer.drain(ITEMS) == destination.read("items").count() == 1
    assert syncer.control.journal("items").runs()[0].attempts == 2


def test_parallel_read_partitions_bulk_update_evenly(spark, source):
    source.append(
        "items",
        create_df(
            spark, ITEM_SCHEMA, *((f"k{n}", timestamp_at(0), 1) for n in range(100))
        ),
    )
    partitioned_df = source.in_parallel(
        ITEMS.backlog(source.read("items")), "items", ITEMS.order, timestamp_at(0)
    )
    rows = partitioned_df.selectExpr("id", "spark_partition_id() AS task").collect()
    assert len({row.id for row in rows}) == 100
    assert to_multiset(row.task for row in rows) == dict.fromkeys(range(4), 25)


def test_row_updated_between_range_reads_is_synced_on_next_run(
    spark, source, service, monkeypatch
):
    source.append(
        "items",
        create_df(
            spark, ITEM_SCHEMA, *((f"k{n}", timestamp_at(0), 1) for n in range(10, 50))
        ),
    )
    original_in_parallel = source.in_parallel

    def read_with_concurrent_updates(*args):
        df = original_in_parallel(*args)
        first_range_df = materialize(df.filter("id < 'k20'"))
        with source.transaction() as transaction:
            for key, offset_seconds in (("k10", 1), ("k49", 2)):
                update_sql = (
                    'UPDATE "items" SET "n" = 2, "updated_at" = ? WHERE "id" = ?'
                )
                transaction.execute(update_sql, str(timestamp_at(offset_seconds)), key)
        return first_range_df.union(df.filter("id >= 'k20'"))

    syncer = Syncer(lambda _: source, service.warehouse, service.control)
    with monkeypatch.context() as patch:
        patch.setattr(source, "in_parallel", read_with_concurrent_updates)
        syncer.drain(ITEMS)
    syncer.drain(ITEMS)
    assert to_multiset(service.copied()) == to_multiset(
        source.read("items").drop("note")
    )


@pytest.mark.parametrize(
    ("product", "per_second"), [("mysql", 1000), ("postgresql", 1)]
)
def test_connection_timeouts_have_overridable_defaults(spark, product, per_second):
    url = f"jdbc:{product}://host/db"
    expected = {
        "connectTimeout": str(10 * per_second),
        "socketTimeout": str(300 * per_second),
    }
    assert Database(spark, url)._properties == expected
    assert Database(spark, url, connectTimeout=5)._properties["connectTimeout"] == "5"


def test_pushes_filtering_and_pagination_down_to_database(source):
    plan = get_physical_plan(
        ITEMS.backlog(source.read("items")).orderBy(*ITEMS.order).limit(2)
    )
    assert "Filter (" not in plan and "note" not in plan


def test_unknown_tables_and_columns_raise_settings_error(spark, source, syncer):
    with pytest.raises(SettingsError, match="unknown table 'gone'"):
        syncer.drain(replace(ITEMS, source_table="gone"))
    syncer.destination = create_database(
        spark, '"id" VARCHAR(20), "updated_at" TIMESTAMP'
    )
    with pytest.raises(SettingsError, match="destination table lacks 'n'"):
        syncer.drain(ITEMS)


def test_mysql_upsert_updates_only_non_key_columns():
    schema = StructType().add("id", "string").add("n", "integer")
    (statement,) = dialect_of("jdbc:mysql://host/db").upserts(
        "s1", "t`1", schema, ["id"]
    )
    assert statement == (
        "INSERT INTO `t``1` (`id`, `n`) SELECT s.`id`, s.`n` FROM `s1` s"
        " ON DUPLICATE KEY UPDATE `t``1`.`id` = `t``1`.`id`, `t``1`.`n` = s.`n`"
    )


def test_connections_resolve_by_name_and_expand_env_vars(spark, tmp_path, monkeypatch):
    connections_path = tmp_path / "connections.toml"
    connections_path.write_text(
        '[sources.shop]\npath = "${SHOP_ROOT}/${SHOP_AREA:live}"\ntables = ["items"]'
    )
    connections = Connections.from_file(spark, connections_path)
    with pytest.raises(SettingsError, match="SHOP_ROOT is not set"):
        connections.source("shop")
    with pytest.raises(SettingsError, match="unknown source 'Shop'"):
        connections.source("Shop")
    monkeypatch.setenv("SHOP_ROOT", "/data")
    assert connections.source("shop").path == "/data/live"
