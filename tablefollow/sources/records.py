"""Build small DataFrames from Python records, such as a table's settings or a job report."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_row_query = f"SELECT CAST(NULL AS struct<{schema.toDDL()}>) AS nulls"
    return spark.sql(f"SELECT nulls.* FROM ({null_row_query}) LIMIT 0")


def records_to_df(
    spark: SparkSession,
    records: Sequence[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Convert records to a DataFrame with the given schema, filling missing fields with null.

    Passing the records through Arrow avoids starting Python workers on the executors.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not records:
        return create_empty_df(spark, spark_schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
