"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablefollow.sources.files import Folder
from tablefollow.sources.schemas import SCHEMAS
from tablefollow.sources.table import Table

# Minimum split size: Spark creates at most one scan task per this many bytes.
BYTES_PER_CORE = 4 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(input_location(spark, data_dir, name).path)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are much more expensive to parse than to shuffle.

    A table too small to use every core is repartitioned; a larger one keeps its input partitioning.
    """
    df = read_input(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = input_location(spark, data_dir, name).size() < num_cores * BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def get_or_create_input_copy(
    data_dir: str, name: str, folder: Folder, *column_defs: str
) -> Table:
    """Return the writable table in ``folder``, initializing it from an input if it does not exist.

    ``column_defs`` are DDL ``name type`` pairs that add columns or widen declared ones.
    """
    fields = StructType.fromDDL(", ".join([SCHEMAS[name], *column_defs]))
    schema = StructType(list({field.name: field for field in fields}.values()))
    return Table(folder).create(schema, input_location(folder.spark, data_dir, name))


def input_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of the named input table."""
    return Folder(spark, data_dir) / f"{name}.parquet"
