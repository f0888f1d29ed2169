"""Sync service test harness with one in-memory source table and failure injection."""

from tablefollow.config.settings import TableSettings
from tablefollow.sources.connections import Warehouse
from tablefollow.sources.files import Folder
from tablefollow.sync.control import ControlStore
from tablefollow.sync.syncer import Syncer
from tests.comparing import create_df

ITEM_SCHEMA = "id string, updated_at timestamp_ntz, n int"
ITEMS = TableSettings(
    "items",
    "shop",
    "items",
    "items",
    ("id", "updated_at", "n"),
    ("n > 0",),
    batch_size=2,
)


class ListSource:
    def __init__(self, spark):
        self.spark = spark
        self.rows = ()
        self.failures = 0

    def read(self, table, since=None):
        if self.failures:
            self.failures -= 1
            raise ConnectionError("no route")
        return create_df(self.spark, ITEM_SCHEMA, *self.rows)

    def in_parallel(self, df, table, order_columns, since):
        return df


class Service:
    def __init__(self, folder: Folder, source: ListSource | None = None):
        self.folder = folder
        self.source = source or ListSource(folder.spark)
        self.control = ControlStore(folder / "control").create_tables()
        self.warehouse = Warehouse(folder / "warehouse")
        self.syncer = Syncer(
            lambda _: self.source, self.warehouse, self.control, retry_seconds=0
        )
        self.journal = self.control.journal("items")
        self.destination = self.warehouse.table("items")

    def restarted(self) -> "Service":
        return Service(self.folder, self.source)

    def configure(self, table_name: str = "items", **overrides) -> None:
        defaults = {
            "source_name": "shop",
            "source_table": "items",
            "dest_table": table_name,
        }
        self.control.create_settings(
            table_name, **defaults | {"columns": [*ITEMS.columns]} | overrides
        )

    def offer(self, *rows: tuple) -> None:
        self.source.rows = rows

    def copied(self):
        return self.destination.read()

    def copied_ids(self) -> list[str]:
        return sorted(row.id for row in self.copied().collect())
