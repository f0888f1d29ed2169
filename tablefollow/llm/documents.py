"""Shared operator helpers for word tokenization, document identity and materialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import quote
from tablefollow.sources.files import Folder
from tablefollow.workspace import create_intermediate_folder

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IDENTITY_TYPE = "struct<id: long, content: long>"

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def count_words(pattern: str = WORD_PATTERN) -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(pattern)).cast(
        "long"
    )


def document_identity(*other_columns: str) -> Column:
    """Build a key that identifies and orders documents even when IDs are null or duplicated.

    It sorts by ``doc_id``, nulls last, and then by a hash of the text and ``other_columns``.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    # Cast to the exact type the key has when read back, so joins can reuse its partitioning.
    return (
        F.struct(doc_id, F.xxhash64("text", *other_columns))
        .cast(IDENTITY_TYPE)
        .alias("identity")
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (one row per ``identity``) to ``docs``, replacing same-named columns."""
    result_columns = [name for name in results.columns if name != "identity"]
    doc_columns = [
        f"row.{quote(name)}"
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    keyed_docs = docs.select(document_identity(), F.struct("*").alias("row"))
    return keyed_docs.join(results, "identity", "left").select(
        *doc_columns, *result_columns
    )


def with_documents(df: DataFrame, docs: DataFrame, *other_columns: str) -> DataFrame:
    """Join ``df`` to deduplicated ``docs`` on ``identity``, adding the document as struct ``row``."""
    keyed_docs = docs.select(
        document_identity(*other_columns), F.struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["identity"]).join(df, "identity")


def materialize(
    rows: DataFrame, folder: Folder | None = None, **options: str
) -> DataFrame:
    """Write rows to shared storage as Parquet and read them back, so they survive executor loss.

    The upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = (folder or create_intermediate_folder(spark)).path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
