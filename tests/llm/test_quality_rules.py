"""Tests for text quality signals, the label model and quality filtering."""

import numpy as np
import pytest

from tablefollow.llm.jobs import quality_verdicts
from tablefollow.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    drop_low_quality,
    evaluate_quality,
)
from tablefollow.llm.text_signals import measure
from tablefollow.sources.inputs import read_input
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)


def test_signals_match_hand_computed_values():
    signals = measure("a b c é#\n \n \na b c é#\nx y | a a a a".encode())
    assert signals[:5] == (14, 18, 3, 1, 12)
    assert not any(measure(b""))


def test_label_model_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((len(is_good), len(accuracies))) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    majority_preds = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    model_preds = model.posterior(votes) >= 0.5
    assert (model_preds == is_good).mean() > (majority_preds == is_good).mean() + 0.02


def test_tolerates_one_weak_rule_failure_but_rejects_junk(spark):
    clean_texts = [generate_prose(n, 200) for n in range(80)]
    repetitive_text = generate_prose(99, 200) + "\nGood night." * 4
    junk_texts = [text.replace(" ", "### ") for text in clean_texts[:10]]
    junk_texts += [text.upper().replace(" ", "!! ") for text in clean_texts[:10]]
    rows = index_by_doc_id(
        evaluate_quality(documents(spark, [repetitive_text, *clean_texts, *junk_texts]))
    )
    assert rows[0]["failed_rules"] == ["repeated_lines"]
    assert [rows[n]["kept"] for n in range(101)] == [True] * 81 + [False] * 20


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [generate_prose(n, 60 + n) for n in range(150)]
    texts += [text.replace(".", "") for text in texts[:50]]
    assert evaluate_quality(documents(spark, texts)).filter("NOT kept").collect() == []


def test_verdicts_match_held_out_labels(spark, sample_dir):
    labels_df = read_input(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    verdicts_df = (
        quality_verdicts(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert verdicts_df.selectExpr("avg(int(kept = is_good))").first()[0] > 0.99


def test_filtering_preserves_full_rows_without_shuffle(spark):
    docs_df = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert filtered_df.columns == [*docs_df.drop("quality").columns, "quality"]
    expected = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50]
    assert sorted((row[:5] for row in filtered_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = evaluate_quality(make_edge_case_documents(spark)).orderBy("doc_id").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row["doc_id"] for row in rows if row["kept"]] == [None, 1, 1, 5, 6, 7, 7]
    assert evaluate_quality(make_empty_documents(spark)).collect() == []
