"""Database-specific SQL for statements that Spark's JDBC source cannot issue itself."""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import StringType, StructField, StructType


class Dialect:
    """Standard SQL dialect, compatible with PostgreSQL 15 and later."""

    quote_mark = '"'
    without_rows = "WITH NO DATA"
    takes_limits = True

    def timeouts(self, connect_seconds: int, read_seconds: int) -> dict[str, int]:
        """Return the connection properties that set the connect and read timeouts."""
        return {"connectTimeout": connect_seconds, "socketTimeout": read_seconds}

    def quote(self, name: str) -> str:
        """Quote a table or column name."""
        quote_char = self.quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def create_staging(
        self, staging: str, target: str, schema: StructType, key: Sequence[str]
    ) -> str:
        """Return DDL for an empty staging table with the given columns and the target's types."""
        columns = ", ".join(self._staged(field, field.name in key) for field in schema)
        select_sql = f"SELECT {columns} FROM {self.quote(target)}"
        return f"CREATE TABLE {self.quote(staging)} AS {select_sql} {self.without_rows}"

    def upserts(
        self, staging: str, target: str, schema: StructType, key: Sequence[str]
    ) -> list[str]:
        """Return the statements that upsert the staging table ``s`` into the target ``t``.

        New rows use a separate ``INSERT`` because Derby's ``MERGE`` checks constraints only
        for the last row that it inserts.
        """
        quoted_target = self.quote(target)
        quoted_staging = self.quote(staging)
        join_condition = " AND ".join(self._same_value(schema[name]) for name in key)
        update_cols = [self.quote(name) for name in schema.names if name not in key]
        assignments = ", ".join(f"{name} = s.{name}" for name in update_cols)
        update_sql = (
            f"MERGE INTO {quoted_target} t USING {quoted_staging} s ON {join_condition} WHEN MATCHED"
            f" THEN UPDATE SET {assignments}"
        )
        is_new = f"NOT EXISTS (SELECT 1 FROM {quoted_target} t WHERE {join_condition})"
        insert_sql = f"{self._insert(staging, target, schema)} WHERE {is_new}"
        return [update_sql, insert_sql] if update_cols else [insert_sql]

    def _insert(self, staging: str, target: str, schema: StructType) -> str:
        return (
            f"INSERT INTO {self.quote(target)} ({self._names(schema.names)})"
            f" SELECT {self._names(schema.names, 's.')} FROM {self.quote(staging)} s"
        )

    def _names(self, names: Iterable[str], prefix: str = "") -> str:
        return ", ".join(prefix + self.quote(name) for name in names)

    def _staged(self, field: StructField, is_key: bool) -> str:
        return self.quote(field.name)

    def _same_value(self, field: StructField) -> str:
        return f"t.{self.quote(field.name)} = s.{self.quote(field.name)}"


class Derby(Dialect):
    """Apache Derby dialect. Limit pushdown is off because Spark omits the limit from the query."""

    takes_limits = False

    def timeouts(self, connect_seconds: int, read_seconds: int) -> dict[str, int]:
        """Return an empty dict, since Derby has no timeout connection properties."""
        return {}

    def _staged(self, field: StructField, is_key: bool) -> str:
        """Stage non-key strings as CLOB.

        Spark sends null strings as CLOB, which Derby rejects for a VARCHAR column.
        """
        name = self.quote(field.name)
        is_string = isinstance(field.dataType, StringType)
        return f"CAST({name} AS CLOB) AS {name}" if is_string and not is_key else name

    def _same_value(self, field: StructField) -> str:
        """Also compare string lengths, since Derby ignores trailing spaces in comparisons."""
        name, equality_sql = self.quote(field.name), super()._same_value(field)
        is_string = isinstance(field.dataType, StringType)
        return (
            f"{equality_sql} AND LENGTH(t.{name}) = LENGTH(s.{name})"
            if is_string
            else equality_sql
        )


class MySql(Dialect):
    """Dialect for MySQL and MariaDB, which lack ``MERGE`` and match on the target's unique keys."""

    quote_mark = "`"
    without_rows = "LIMIT 0"

    def timeouts(self, connect_seconds: int, read_seconds: int) -> dict[str, int]:
        """Return the timeout properties in milliseconds, as MySQL expects."""
        return super().timeouts(1000 * connect_seconds, 1000 * read_seconds)

    def upserts(
        self, staging: str, target: str, schema: StructType, key: Sequence[str]
    ) -> list[str]:
        """Return a single upsert statement. Matched rows keep their existing key values."""
        quoted_target = self.quote(target)
        assignments = ", ".join(
            f"{quoted_target}.{self.quote(name)} = {quoted_target if name in key else 's'}.{self.quote(name)}"
            for name in schema.names
        )
        return [
            f"{self._insert(staging, target, schema)} ON DUPLICATE KEY UPDATE {assignments}"
        ]


def dialect_of(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    subprotocol = url.split(":")[1]
    return {"derby": Derby, "mysql": MySql, "mariadb": MySql}.get(
        subprotocol, Dialect
    )()
