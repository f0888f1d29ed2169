"""Detect license text by diagonal voting, using only DataFrame operations.

Each word k-gram in a document is joined to the template k-grams on its hash. A hit votes for a
*diagonal*: its document position minus its template position. All hits of a verbatim copy fall on
one diagonal, and each inserted or deleted word shifts subsequent hits to an adjacent one. Nearby
diagonals are merged into a candidate span, which is then verified.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns
from tablefollow.llm.documents import document_identity, materialize
from tablefollow.llm.license_templates import BASE_PHRASES, NAMES, NOTICES, Template
from tablefollow.sources.records import records_to_df

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Template k-grams are broadcast; limiting the character count also bounds the k-gram count.
MAX_TEMPLATE_CHARS = 4_000_000
NGRAM_SIZE = 3
MAX_SHIFT = 6

# Chain a span's hits in document order, keeping those that match the template word for word and
# advance in both texts. Words shared by overlapping k-grams are counted once.
_CHAIN_HITS_SQL = """aggregate(
    filter(hits, hit -> hit.is_same),
    named_struct('first', -1, 'at', -{k}, 'template_at', -{k}, 'words', 0),
    (chain, hit) -> if(
        hit.at > chain.at AND hit.template_at > chain.template_at,
        named_struct(
            'first', if(chain.words = 0, hit.at, chain.first),
            'at', hit.at,
            'template_at', hit.template_at,
            'words',
            chain.words + least({k}, hit.at - chain.at, hit.template_at - chain.template_at)),
        chain))"""


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NAMES, *NOTICES),
    ngram_size: int = NGRAM_SIZE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return one row per document span that meets a template's ``min_score``.

    The result has ``doc_id``, ``identity``, ``template`` (its index), ``label``, ``start_word`` and
    ``end_word`` (zero-based, end exclusive), and ``score``, the fraction of template words matched
    in order. Diagonals up to ``max_shift`` apart are merged, except for templates that require a
    full match. Matching is ASCII case-insensitive. Null and empty texts have no spans, and rows
    with the same ID and text are treated as one document.
    """
    return _build_verified_spans(
        _find_template_hits(docs, templates, ngram_size), ngram_size, max_shift
    )


def label_licenses(
    docs: DataFrame,
    base_templates: Sequence[Template] = BASE_PHRASES,
    extra_templates: Sequence[Template] = (*NAMES, *NOTICES),
) -> DataFrame:
    """Aggregate the spans of :func:`find_license_spans` per input row, scanning the texts once.

    The result has ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (the count
    and the minimum and maximum start of spans matching ``base_templates``); the sorted arrays
    ``base_labels`` and ``labels``; and the highest ``score``. Other input columns are ignored.

    A row with no spans, such as one with null or empty text, has no labels, null start positions
    and a score of 0. Text length is unlimited. Duplicate rows and rows with null IDs each produce
    an output row. Empty input returns an empty DataFrame.
    """
    base_filter = f"FILTER (WHERE template < {len(base_templates)})"
    aggregations = to_aliased_columns(
        n_base=f"count(*) {base_filter}",
        first_word=f"min(start_word) {base_filter}",
        last_word=f"max(start_word) {base_filter}",
        base_labels=f"sort_array(collect_set(label) {base_filter})",
        labels="sort_array(collect_set(label))",
        score="max(score)",
    )
    hits = materialize(
        _find_template_hits(docs, (*base_templates, *extra_templates), NGRAM_SIZE)
    )
    span_stats = (
        _build_verified_spans(hits, NGRAM_SIZE, MAX_SHIFT)
        .groupBy("identity")
        .agg(*aggregations)
    )
    word_counts = hits.filter("is_head").select("doc_id", "identity", "n_words")
    return word_counts.join(span_stats, "identity", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "coalesce(base_labels, array()) AS base_labels",
        "coalesce(labels, array()) AS labels",
        "coalesce(score, 0) AS score",
    )


def _find_template_hits(
    docs: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Join document k-grams to template k-grams on their hash.

    Each input row also produces exactly one ``is_head`` row, whose ``template`` may be null, so
    documents without hits are preserved.
    """
    template_ngrams = F.broadcast(
        _build_template_ngrams(docs.sparkSession, templates, k)
    )
    return (
        _explode_ngrams(docs.select("doc_id", document_identity(), "text"), k)
        .join(template_ngrams, "hash", "left")
        .withColumn(
            "is_head", F.expr("coalesce(at, 0) = 0 AND coalesce(place_no, 1) = 1")
        )
        .filter("is_head OR template IS NOT NULL")
        .withColumn(
            "is_same",
            _normalize_ngram("gram", k) == _normalize_ngram("template_gram", k),
        )
        .drop("hash", "gram", "template_gram", "place_no")
    )


def _build_verified_spans(hits: DataFrame, k: int, max_shift: int) -> DataFrame:
    """Group hits by diagonal, merge nearby diagonals into spans, and verify each span."""
    group_cols = [
        "identity",
        "template",
        "doc_id",
        "label",
        "min_score",
        "template_words",
    ]
    diagonal_window = Window.partitionBy("identity", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    is_new_span = shift > F.when(F.col("min_score") < 1, max_shift).otherwise(0)
    return (
        hits.filter("template IS NOT NULL")
        .groupBy(*group_cols, F.expr("at - template_at AS diagonal"))
        .agg(F.expr("collect_set(struct(at, template_at, is_same)) AS hits"))
        .withColumn("span", F.count_if(is_new_span).over(diagonal_window))
        .groupBy(*group_cols, "span")
        .agg(F.expr("sort_array(flatten(collect_list(hits))) AS hits"))
        .filter(f"size(hits) * {k} >= min_score * template_words")
        .withColumn("chain", F.expr(_CHAIN_HITS_SQL.format(k=k)))
        .filter("chain.words >= min_score * template_words")
        .selectExpr(
            "doc_id",
            "identity",
            "template",
            "label",
            "bigint(chain.first) AS start_word",
            f"bigint(chain.at + {k}) AS end_word",
            "chain.words / template_words AS score",
        )
    )


def _explode_ngrams(texts: DataFrame, k: int) -> DataFrame:
    """Explode ``text`` into one row per k-gram, with its start, hash and the text's ``n_words``.

    Words are fully lowercased before hashing, which is much cheaper than ASCII-only lowercasing.
    Hits are verified afterwards using :func:`_normalize_ngram`.
    """
    count_sql = f"greatest(0, size(words) - {k - 1})"
    slices_sql = ", ".join(
        f"slice(words, {start + 1}, {count_sql})" for start in range(k)
    )
    return (
        texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn("n_words", F.expr("greatest(0L, size(words))"))
        # posexplode_outer also stops Spark from tokenizing each text again for an emptiness check.
        .selectExpr("*", f"posexplode_outer(arrays_zip({slices_sql})) AS (at, gram)")
        .withColumn("hash", F.xxhash64(*map(F.lower, _ngram_words("gram", k))))
        .drop("text", "words")
    )


def _ngram_words(ngram_col: str, k: int) -> list[Column]:
    return [F.col(ngram_col)[str(i)] for i in range(k)]


def _normalize_ngram(ngram_col: str, k: int) -> Column:
    """Join a k-gram's words with spaces and lowercase ASCII letters only."""
    return F.translate(
        F.concat_ws(" ", *_ngram_words(ngram_col, k)), ascii_uppercase, ascii_lowercase
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates may have {MAX_TEMPLATE_CHARS} characters in all")
    records = [
        {
            **asdict(template),
            "template": i,
            "template_words": len(re.findall(WORD_PATTERN, template.text)),
        }
        for i, template in enumerate(templates)
    ]
    if any(record["template_words"] < k for record in records):
        raise ValueError(f"every template needs at least {k} words")
    schema = (
        "template int, label string, text string, min_score double, template_words int"
    )
    occurrence_number = F.row_number().over(
        Window.partitionBy("hash").orderBy("template", "at")
    )
    return (
        _explode_ngrams(records_to_df(spark, records, schema), k)
        .withColumn("place_no", occurrence_number)
        .withColumnsRenamed({"at": "template_at", "gram": "template_gram"})
        .drop("n_words")
    )
