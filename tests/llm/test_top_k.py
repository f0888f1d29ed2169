"""Test pruned top-k search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablefollow.llm import top_k
from tablefollow.llm.top_k import quantize, top_inner_products
from tests.comparing import create_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def make_skewed_vectors(count):
    """Generate vectors with widely varying norms and most of their variance in a few directions."""
    rng = np.random.default_rng(0)
    correlated = (rng.normal(size=(count, 16)) / np.arange(1, 17)) @ rng.normal(
        size=(16, 16)
    )
    return (correlated * rng.lognormal(3, 1, (count, 1))).astype(np.int64)


@pytest.mark.parametrize("bands", [top_k.BANDS, 3])
@pytest.mark.parametrize(
    "vectors",
    [make_skewed_vectors(1500), np.random.default_rng(1).integers(-1, 2, (1500, 3))],
)
def test_results_match_brute_force_including_ties(spark, monkeypatch, vectors, bands):
    monkeypatch.setattr(top_k, "BANDS", bands)
    monkeypatch.setattr(top_k, "VALUES_PER_TILE_SIDE", 200 * vectors.shape[1])
    vectors_df = create_df(spark, VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, len(vectors), 5):
        scores = vectors @ vectors[query_id]
        top_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    assert (
        sorted(
            top_inner_products(
                vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=7
            ).collect()
        )
        == expected
    )


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    vectors = make_skewed_vectors(20_000)
    scored_counts = []
    original_exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    ids = np.arange(len(vectors))
    lower_bounds = np.full(len(ids), -np.inf)
    table = pa.table(
        {
            "vec_id": ids,
            "version": ids,
            "floor": lower_bounds,
            "vector": vectors.tolist(),
        }
    )
    top_k._search_tile(table[:100], table, np.linalg.svd(vectors.T @ vectors)[0], k=10)
    assert sum(scored_counts) < 0.01 * 100 * len(vectors)


def test_queries_skip_low_norm_bands(spark, monkeypatch):
    vectors = make_skewed_vectors(3000)
    band_counts = []
    original_search = top_k._TileLayout.search

    def search_spy(layout, queries_df, bands, k):
        band_counts.extend(
            row["last_band"] + 1 - bands.start for row in queries_df.collect()
        )
        return original_search(layout, queries_df, bands, k)

    monkeypatch.setattr(top_k._TileLayout, "search", search_spy)
    monkeypatch.setattr(top_k, "VALUES_PER_TILE_SIDE", vectors.size // 20)
    vectors_df = create_df(spark, VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    assert (
        top_inner_products(vectors_df.filter("vec_id < 100"), vectors_df).count()
        == 1000
    )
    assert sum(band_counts) < 0.25 * 20 * 100


def test_duplicate_vectors_across_bands_break_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VALUES_PER_TILE_SIDE", 200)
    duplicates_df = create_df(
        spark, VECTOR_SCHEMA, *((vec_id, [3, 4]) for vec_id in range(900, 0, -1))
    )
    queries_df = create_df(
        spark, VECTOR_SCHEMA, (1, [3, 4]), (-1, [-3, -4]), (0, [0, 0])
    )
    assert sorted(top_inner_products(queries_df, duplicates_df, k=2).collect()) == [
        (-1, 1, 1, -25),
        (-1, 2, 2, -25),
        (0, 1, 1, 0),
        (0, 2, 2, 0),
        (1, 1, 2, 25),
        (1, 2, 3, 25),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    embeddings = [
        [1, -0.001],
        None,
        [None, 1],
        [float("nan"), 1],
        [float("-inf"), 1],
        [],
        [0.5],
    ]
    rows = [
        *enumerate(embeddings),
        (6, [0.5]),
        (0, [1, -0.001]),
        (None, [9]),
        (7, [1e30, 0]),
    ]
    vectors_df = create_df(
        spark, "vec_id long, embedding array<float>", *rows
    ).withColumns(
        {
            "vector": quantize(F.col("embedding")),
            "score": F.lit("x"),
            "shard": F.lit("x"),
        }
    )
    result_df = top_inner_products(vectors_df.filter("vec_id < 5"), vectors_df)
    assert sorted(result_df.collect()) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 6, 1024 * 512),
        (0, 3, 6, 1024 * 512),
        (0, 4, 5, 0),
    ]
    assert (
        top_inner_products(vectors_df, create_df(spark, VECTOR_SCHEMA)).collect() == []
    )
    assert (
        top_inner_products(create_df(spark, VECTOR_SCHEMA), vectors_df).collect() == []
    )
