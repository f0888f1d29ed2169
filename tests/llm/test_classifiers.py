"""Tests for language identification and the co-trained quality classifier on held-out data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablefollow.llm.co_training import classify_quality
from tablefollow.llm.jobs import predicted_languages
from tablefollow.llm.language_id import CharNgrams, LanguageClassifier
from tablefollow.sources.inputs import read_input
from tests.comparing import create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def bucket_counts(texts):
    ngrams = CharNgrams()
    counts = [Counter() for _ in texts]
    for row_slice, starts, buckets in ngrams.sparse_rows(
        pa.array([text.encode() for text in texts])
    ):
        for doc_counts, doc_buckets in zip(
            counts[row_slice], np.split(buckets, starts[1:], axis=1), strict=True
        ):
            doc_counts.update(doc_buckets[doc_buckets < ngrams.buckets].tolist())
    return counts


def test_ngrams_cover_full_text_without_crossing_document_boundaries():
    texts = ["", "Ab", generate_prose(1, 12_000), "é語😀", generate_prose(2, 3000)]
    batch_counts = bucket_counts(texts)
    assert batch_counts == [bucket_counts([text.lower()])[0] for text in texts]
    assert [counts.total() for counts in batch_counts] == [
        3 * len(text) + 3 for text in texts
    ]


def test_posterior_matches_manual_calculation(spark):
    train_df = create_df(
        spark, DOCUMENT_SCHEMA, (0, "aa", "x"), (1, "b", "y"), (2, "b", "y")
    )
    classifier = LanguageClassifier.fit(
        train_df, CharNgrams(longest=1, bits=8), smoothing=1
    )
    # The input is normalized to " a ". Including padding, x has 4 training characters and y has 6.
    joint_x = 1 / 3 * 3 * 3 * 3 / 260**3
    joint_y = 2 / 3 * 5 * 1 * 5 / 262**3
    prediction = classifier.predict(documents(spark, ["A"])).first()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "y",
        pytest.approx(joint_y / (joint_x + joint_y), rel=1e-5),
    )


def test_fit_skips_languages_whose_texts_have_no_letters(spark):
    train_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        (0, "12", "w"),
        (1, "a", "x"),
        (2, None, "y"),
        (3, "b", "z"),
    )
    classifier = LanguageClassifier.fit(train_df)
    assert classifier.languages == ("x", "z")
    assert classifier.predict(documents(spark, ["b"])).first()["lang_pred"] == "z"


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = predicted_languages(spark, sample_dir).filter("held_out")
    eval_df = predictions_df.join(read_input(spark, sample_dir, "documents"), "doc_id")
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_language_classifier_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    classifier = LanguageClassifier.fit(docs)
    rows = classifier.predict(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row["doc_id"] for row in rows if row["lang_pred"] == "und"} == {
        2,
        3,
        4,
        None,
    }
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        classifier.predict(documents(spark, ["12 + 3?"])).first()["lang_pred"] == "und"
    )
    assert classifier.predict(make_empty_documents(spark)).collect() == []
    untrained_df = LanguageClassifier.fit(make_empty_documents(spark)).predict(docs)
    assert untrained_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]


def test_quality_classifier_beats_baseline_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_input(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = classify_quality(docs, labels.filter("doc_id % 2 = 0"))
    eval_df = scores_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    mse_exprs = [
        f"avg(pow({name} - quality, 2))"
        for name in ("content_score", "page_score", "score")
    ]
    content_mse, page_mse, combined_mse, baseline_mse = eval_df.selectExpr(
        *mse_exprs, "var_pop(quality)"
    ).first()
    assert max(content_mse, page_mse) < 0.6 * baseline_mse
    assert combined_mse < 0.1 * baseline_mse


def test_content_view_learns_new_spam_type_from_page_view_pseudo_labels(spark):
    def make_document(doc_id):
        text = generate_prose(doc_id, 100)
        variants = [
            text,
            text,
            text.replace(" ", "### "),
            text.replace("e", "3").replace("r", "7"),
        ]
        return (
            doc_id,
            variants[doc_id % 4],
            "en",
            "spam" if doc_id % 4 >= 2 else "press",
            600,
        )

    docs = create_df(spark, DOCUMENT_SCHEMA, *map(make_document, range(600)))
    labels = create_df(
        spark, LABEL_SCHEMA, *[(n, int(n % 4 < 2)) for n in range(240) if n % 4 != 3]
    )

    def compute_recall(rounds):
        unlabeled_spam_df = classify_quality(docs, labels, rounds=rounds).filter(
            "doc_id % 4 = 3"
        )
        return unlabeled_spam_df.agg(
            F.avg((F.col("content_score") < 0.5).cast("int"))
        ).first()[0]

    assert compute_recall(rounds=0) < 0.5 and compute_recall(rounds=3) > 0.9


def test_quality_classifier_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (7, 0),
        (7, 1),
        (None, 1),
    )
    scores = [
        row["score"] for row in classify_quality(docs, labels, rounds=1).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    untrained_df = classify_quality(docs, create_df(spark, LABEL_SCHEMA))
    assert untrained_df.select("score", "kept").distinct().collect() == [(0.5, True)]
    assert classify_quality(make_empty_documents(spark), labels).collect() == []
