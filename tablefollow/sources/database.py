"""JDBC source and destination for relational databases."""

import hashlib
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.config.rules import SettingsError
from tablefollow.config.settings import TableSettings
from tablefollow.functions.names import quote, quote_all
from tablefollow.operators.keyset import Position, last_position, rows_up_to
from tablefollow.sources.dialects import dialect_of
from tablefollow.workspace import materialize

CONNECT_TIMEOUT_SECONDS = 10
READ_TIMEOUT_SECONDS = 300

POSITION_TABLE = "sync_position"
_POSITION_COLUMNS = """
    table_name VARCHAR(255) NOT NULL, part_no INT NOT NULL, generation VARCHAR(255) NOT NULL,
    part_text VARCHAR(4000) NOT NULL, PRIMARY KEY (table_name, part_no)"""


class Transaction:
    """Runs SQL on one connection. Parameters and results are strings, cast by the database."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters: str) -> list[str]:
        """Execute a statement and return the first column of its result set, if any."""
        statement = self._connection.prepareStatement(sql)
        try:
            statement.setQueryTimeout(READ_TIMEOUT_SECONDS)
            for index, parameter in enumerate(parameters, start=1):
                statement.setString(index, parameter)
            values = []
            if statement.execute():
                result_set = statement.getResultSet()
                while result_set.next():
                    values.append(result_set.getString(1))
            return values
        finally:
            statement.close()


class Database:
    """A database whose JDBC driver is on Spark's classpath.

    ``connections`` limits how many tasks connect at once, and ``rows_per_connection`` is the row
    threshold for opening another connection. ``options``, such as ``user`` and ``password``, are
    passed to every connection. Unless overridden there, the connect timeout is 10 seconds and the
    read timeout is 300 seconds. String keys are compared using the database's collation.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 4,
        rows_per_connection: int = 100_000,
        **options: str,
    ):
        self.spark = spark
        self.dialect = dialect_of(url)
        self.connections = connections
        self.rows_per_connection = rows_per_connection
        timeouts = self.dialect.timeouts(CONNECT_TIMEOUT_SECONDS, READ_TIMEOUT_SECONDS)
        self._properties = {
            name: str(value) for name, value in (timeouts | options).items()
        }
        self._options = {
            "url": url,
            "preferTimestampNTZ": "true",
            "pushDownLimit": str(self.dialect.takes_limits).lower(),
            "queryTimeout": str(READ_TIMEOUT_SECONDS),
            **self._properties,
        }

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on any exception."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        connection = jvm.java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def read(self, table: str, since: datetime | None = None) -> DataFrame:
        """Read through a JDBC catalog, which pushes down projections, filters and top-N queries."""
        try:
            return self.spark.table(f"{self._catalog()}.{quote(table)}")
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                raise SettingsError(f"unknown table {table!r}") from error
            raise

    def in_parallel(
        self, df: DataFrame, table: str, order: Sequence[str], since: datetime
    ) -> DataFrame:
        """Read a large slice as equal-sized key ranges, one per connection.

        Partitioning by time would send a bulk update, whose rows share one watermark, through a
        single connection. The database computes the boundaries, so they follow its collation.

        The reads do not share a snapshot, so all are capped at the maximum position found up
        front. A row updated during the read then sorts after the run's final position.
        """
        latest_df = df.orderBy(*map(F.desc, quote_all(order))).limit(1)
        end_position = Position.from_text(
            latest_df.agg(last_position(order)).first()[0]
        )
        if end_position is None:
            return df.limit(0)
        df = rows_up_to(df, order, end_position)
        watermark, key = (self.dialect.quote(name) for name in order[:2])
        recent_rows_sql = (
            f"FROM {self.dialect.quote(table)} WHERE {watermark} >= {{ts '{since}'}}"
        )
        with self.transaction() as txn:
            row_count = int(txn.execute(f"SELECT COUNT(*) {recent_rows_sql}")[0])
            range_size = max(
                self.rows_per_connection, math.ceil(row_count / self.connections)
            )
            if row_count <= range_size:
                return df
            bounds = txn.execute(
                f"SELECT k FROM (SELECT k, ROW_NUMBER() OVER () AS n"
                f" FROM (SELECT {key} AS k {recent_rows_sql} ORDER BY {key}) sorted) numbered"
                f" WHERE MOD(n, {range_size}) = 0 AND n < {row_count} AND k IS NOT NULL ORDER BY k"
            )
        key_col = F.col(quote(order[1]))
        key_type = df.schema[order[1]].dataType
        above_bounds = [
            F.lit(True),
            *(key_col > F.lit(bound).cast(key_type) for bound in bounds),
            F.lit(False),
        ]
        return reduce(
            DataFrame.union,
            (df.filter(lower & ~upper) for lower, upper in pairwise(above_bounds)),
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table. Each task commits independently."""
        df.write.format("jdbc").options(**self._options).save(
            mode="append",
            dbtable=self.dialect.quote(table),
            numPartitions=self.connections,
        )

    def prepare(self, settings: TableSettings, schema: StructType) -> None:
        """Check that all destination columns exist. The owner manages types, keys and indexes."""
        missing = sorted(
            set(schema.names) - set(self.read(settings.dest_table).columns)
        )
        if missing:
            raise SettingsError(
                f"the destination table lacks {', '.join(map(repr, missing))}"
            )

    def stored_position(self, settings: TableSettings) -> Position | None:
        """Return the last committed position for this table and settings generation, if any."""
        if not self._has_positions():
            return None
        with self.transaction() as txn:
            parts = txn.execute(
                f"SELECT part_text FROM {self.dialect.quote(POSITION_TABLE)}"
                " WHERE table_name = ? AND generation = ? ORDER BY part_no",
                settings.table_name,
                settings.generation,
            )
        return Position.from_text(parts)

    @contextmanager
    def writing(
        self, settings: TableSettings, df: DataFrame, advance_position: bool
    ) -> Iterator[tuple[int, Position | None]]:
        """Upsert rows and store their position in one transaction when the context exits.

        Rows go to a staging table first because each task commits independently. A task retried
        after committing would stage duplicates; that fails the attempt, and the next attempt
        starts with a new staging table.
        """
        staging = f"staged_{uuid4().hex}"
        target = settings.dest_table
        key = settings.key
        if not self._has_positions():
            self._execute(
                f"CREATE TABLE {self.dialect.quote(POSITION_TABLE)} ({_POSITION_COLUMNS})"
            )
        self._execute(self.dialect.create_staging(staging, target, df.schema, key))
        try:
            row_count, position = self._stage(
                staging, df, settings.order if advance_position else ()
            )
            yield row_count, position
            with self.transaction() as txn:
                for statement in self.dialect.upserts(staging, target, df.schema, key):
                    txn.execute(statement)
                if position:
                    self._store_position(txn, settings, position)
        finally:
            self._execute(f"DROP TABLE {self.dialect.quote(staging)}")

    def _stage(
        self, staging: str, df: DataFrame, order: Sequence[str]
    ) -> tuple[int, Position | None]:
        materialized_df = materialize(df)
        position_expr = last_position(order) if order else F.lit(None)
        row_count, position = materialized_df.agg(F.count("*"), position_expr).first()
        self.append(staging, materialized_df)
        staged_count = int(
            self._execute(f"SELECT COUNT(*) FROM {self.dialect.quote(staging)}")[0]
        )
        if staged_count != row_count:
            raise OSError(f"{staged_count} rows were staged instead of {row_count}")
        return row_count, Position.from_text(position)

    def _store_position(
        self, txn: Transaction, settings: TableSettings, position: Position
    ) -> None:
        position_table = self.dialect.quote(POSITION_TABLE)
        txn.execute(
            f"DELETE FROM {position_table} WHERE table_name = ?", settings.table_name
        )
        for part_no, part in enumerate(position.to_text()):
            insert_sql = f"INSERT INTO {position_table} VALUES (?, {part_no}, ?, ?)"
            txn.execute(insert_sql, settings.table_name, settings.generation, part)

    def _has_positions(self) -> bool:
        return self.spark.catalog.tableExists(f"{self._catalog()}.{POSITION_TABLE}")

    def _execute(self, sql: str) -> list[str]:
        with self.transaction() as txn:
            return txn.execute(sql)

    def _catalog(self) -> str:
        """Register a JDBC catalog and return its name, derived from the connection options."""
        redacted_options = {
            option: value
            for option, value in self._options.items()
            if option != "password"
        }
        name = (
            "jdbc_" + hashlib.sha256(repr(redacted_options).encode()).hexdigest()[:16]
        )
        for option, value in self._options.items():
            self.spark.conf.set(f"spark.sql.catalog.{name}.{option}", value)
        self.spark.conf.set(
            f"spark.sql.catalog.{name}",
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        )
        return name
