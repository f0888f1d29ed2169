"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input directory. All but the last
return the columns of the documents table and drop any extra columns. Nulls, duplicate rows and
empty tables are handled as documented by the stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefollow.llm.documents import materialize
from tablefollow.llm.jobs import build_standard_mix
from tablefollow.llm.packing import pack_documents
from tablefollow.llm.quality_rules import drop_low_quality
from tablefollow.llm.simhash import drop_near_duplicates
from tablefollow.llm.substring_dedup import deduplicate_substrings
from tablefollow.session import build_session
from tablefollow.sources.inputs import read_for_parsing
from tablefollow.workspace import create_intermediate_folder, removing_intermediates

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs.select(*COLUMNS)).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, and drop documents this leaves empty."""
    has_removed_spans = "size(removed_spans) > 0"
    return (
        deduplicate_substrings(docs.select(*COLUMNS))
        .withColumn("text", F.col("kept_text"))
        .withColumn(
            "n_chars", F.expr(f"if({has_removed_spans}, char_length(text), n_chars)")
        )
        .filter(f"NOT ({has_removed_spans} AND text = '')")
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in mix order, each sampled 0 to 3 times."""
    docs = docs.select(*COLUMNS)
    return build_standard_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in stored (mix) order. ``row_id`` distinguishes duplicates."""
    # Part numbers are only padded to five digits, so larger ones sort incorrectly by file name.
    sort_columns = {
        "part": F.regexp_extract(F.input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
            "long"
        ),
        "file": F.input_file_name(),
        "split": F.input_file_block_start(),
        "row_no": F.monotonically_increasing_id(),
    }
    segments = pack_documents(
        docs.withColumns(sort_columns), order=(*sort_columns, "doc_id")
    )
    return segments.withColumn("ids_crc32", F.crc32("token_ids")).drop(*sort_columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_for_parsing(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_intermediate_folder(spark)
        with removing_intermediates():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("sf_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the pieces of the packed sequences"
    )
    options = parser.parse_args()
    with removing_intermediates():
        run(build_session(), options.sf_dir).write.parquet(options.output)
