"""Predefined jobs that run each operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefollow.llm.co_training import classify_quality
from tablefollow.llm.language_id import LanguageClassifier
from tablefollow.llm.language_model import score_documents
from tablefollow.llm.licenses import label_licenses
from tablefollow.llm.mixing import (
    Mix,
    assign_round_robin_weights,
    measure_sizes,
    plan_mix,
)
from tablefollow.llm.packing import pack_documents
from tablefollow.llm.quality_rules import evaluate_quality
from tablefollow.llm.simhash import find_near_duplicates
from tablefollow.llm.substring_dedup import deduplicate_substrings
from tablefollow.llm.top_k import quantize, top_inner_products
from tablefollow.sources.inputs import read_for_parsing, read_input

SOURCE_WEIGHTS = (5, 2, 1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against weakly supervised quality rules."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of 100 bytes or more."""
    return deduplicate_substrings(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return build_standard_mix(_read_documents(spark, data_dir)).per_document()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 inner products, using every hundredth one as a query."""
    embeddings = read_input(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    return score_documents(
        _read_documents(spark, data_dir), ~_is_held_out(folds=7)
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    labelled = label_licenses(_read_documents(spark, data_dir))
    return labelled.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on three of four folds."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=4)
    )
    classifier = LanguageClassifier.fit(docs.filter("NOT held_out"))
    return classifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents with classifiers co-trained from the labelled subset."""
    return classify_quality(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "labels")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return metadata for each chunk."""
    return pack_documents(read_input(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix with source weights 5, 2 and 1 assigned round-robin."""
    sizes = measure_sizes(docs)
    return plan_mix(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null IDs are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {folds} <=> 2")


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        repeated_substrings,
        simhash_groups,
        source_mix,
        nearest_vectors,
        language_model_scores,
        license_labels,
        predicted_languages,
        quality_scores,
        packed_sequences,
    )
}
