"""Helpers for comparing Spark results with DuckDB results on the same files."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.sources.records import records_to_df


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the default watermark."""
    return datetime(2026, 7, 11) + timedelta(seconds=seconds)


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing values with null."""
    columns = StructType.fromDDL(schema).names
    return records_to_df(
        spark, [dict(zip(columns, row, strict=False)) for row in rows], schema
    )


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating scan filters or columns."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator incremented each time a task reads one."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read() -> bool:
        read_count.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()()), read_count


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        conn.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the DuckDB query have the same columns and multiset of rows."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    actual_rows = to_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows, "the tables give the comparison nothing to work on"
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
