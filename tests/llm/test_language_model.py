"""Tests comparing the n-gram automaton's scores with the smoothing formula applied per token."""

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from tablefollow.llm import language_model
from tablefollow.llm.jobs import language_model_scores
from tablefollow.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)


def ngrams_by_token(text, order):
    """Return the n-grams ending at each token, shortest first. None is the BOS/EOS marker."""
    tokens = (None, *(text or "").encode().lower().split(), None)
    ends = range(2, len(tokens) + 1)
    return [
        [tokens[end - n : end] for n in range(1, min(order, end) + 1)] for end in ends
    ]


def compute_reference_scores(texts, train_texts, order, strength):
    train_ngrams = [
        ngrams for text in train_texts for ngrams in ngrams_by_token(text, order)
    ]
    counts = Counter(ngram for ngrams in train_ngrams for ngram in ngrams)
    total = 1 + sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1)
    for text in texts:
        score = 0
        for unigram, *higher_order_ngrams in ngrams_by_token(text, order):
            prob = (counts[unigram] + 1) / total
            for ngram in higher_order_ngrams:
                prob = (counts[ngram] + strength * prob) / (
                    counts[ngram[:-1]] + strength
                )
            score += log10(prob)
        yield score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_implementation(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    rng = random.Random(order)
    words = ["a", "A", "b", "c", "É", "é", "a-rather-long-word"]
    texts = [
        " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 30, 400])))
        for _ in range(60)
    ]
    texts += [None, "unseen a b", "a b unseen a\n\tb c"]
    is_training = F.expr("doc_id < 45")
    rows = index_by_doc_id(
        score_documents(documents(spark, texts), is_training, order, prior_strength=3)
    )
    expected = list(compute_reference_scores(texts, texts[:45], order, strength=3))
    assert [rows[n]["score"] for n in range(len(texts))] == pytest.approx(expected)


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("avg(int(base_score < score AND score < 0))").first()[0]
        > 0.9
    )


def test_scoring_handles_edge_cases(spark):
    rows = score_documents(
        make_edge_case_documents(spark), F.expr("doc_id < 7")
    ).collect()
    expected_token_counts = Counter(
        (row[0], 1 + len((row[1] or "").encode().split())) for row in EDGE_CASE_ROWS
    )
    assert (
        Counter((row["doc_id"], row["n_tokens"]) for row in rows)
        == expected_token_counts
    )
    assert {row["train_tokens"] for row in rows} == {3 * 121 + 3 + 50_001 + 2}

    untrained_df = score_documents(documents(spark, ["a b", None]), F.lit(False))
    assert untrained_df.select("n_known", "score").collect() == [(0, 0.0)] * 2
    assert score_documents(make_empty_documents(spark), F.lit(True)).collect() == []
