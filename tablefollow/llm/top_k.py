"""Exact top-k maximum inner product search, pruned by norms and rotated partial sums.

Vectors are rotated by the singular vectors of the candidates, which preserves inner products and
concentrates most of their magnitude in the leading dimensions. Candidates are scanned by descending
norm. By Cauchy-Schwarz, a query can stop once ``|q| |p|`` falls below its k-th score, and a pair is
pruned once its partial sum plus the product of the residual norms does. The remaining pairs are
scored with integer arithmetic. See Li, Chan, Yiu and Mamoulis, "FEXIPRO" (2017).

The norm ordering also applies across the cluster. Candidates are range-partitioned by norm into
*bands*. The highest-norm band is searched first, which gives every query a lower bound on its k-th
score (the ``floor`` column). A query is then sent only to the bands that can still reach that
bound. Query blocks are cogrouped with the shards of a band into tiles of bounded size; neither side
is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefollow.llm.documents import materialize
from tablefollow.operators.ranges import sample_range_boundaries

MAX_DIMENSIONS = 4096
BANDS = 64
VALUES_PER_TILE_SIDE = 1 << 22
QUERY_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 1024

_ROUNDING_TOLERANCE = 1e-9
_SPARSE_PAIR_RATIO = 1 / 64
_INT64_MAX = np.iinfo(np.int64).max
_MATCH_SCHEMA = "query_id long, version long, vec_id long, score long"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding self-matches.

    Both tables have ``vec_id`` and an integer ``vector``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Queries are deduplicated, while a duplicate candidate takes one rank per row.
    Scores are clamped to the range of a long. If either table is empty, so is the result.
    """
    queries = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("version", F.xxhash64("vector"))
    )
    candidates = materialize(
        _filter_valid_vectors(candidates).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    n_queries, query_width = queries.selectExpr("count(*)", "max(size(vector))").first()
    n_candidates, candidate_width = candidates.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    width = max(1, query_width or 0, candidate_width or 0)
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} dimensions at most")

    sc = candidates.sparkSession.sparkContext
    rotation = sc.broadcast(_compute_singular_vectors(candidates, width))
    n_blocks = 1 + n_queries * width // VALUES_PER_TILE_SIDE
    n_shards = 1 + n_candidates * width // VALUES_PER_TILE_SIDE
    n_shards = max(
        n_shards, min(4 * sc.defaultParallelism // n_blocks, n_candidates // (32 * k))
    )
    n_bands = min(BANDS, n_shards)
    banded = _assign_norm_bands(candidates, n_candidates, n_bands)
    tiles = _TileLayout(
        banded, rotation, n_blocks, shards_per_band=-(-n_shards // n_bands)
    )

    initial_queries = queries.withColumns(
        {"floor": F.lit(-np.inf), "last_band": F.lit(0)}
    )
    top_matches = materialize(
        _select_top_k(tiles.search(initial_queries, range(1), k), k)
    )

    pending_queries = materialize(
        _with_score_thresholds(queries, top_matches, banded, k).filter("last_band > 0")
    )
    if last_band := pending_queries.agg(F.max("last_band")).first()[0]:
        additional_matches = tiles.search(pending_queries, range(1, last_band + 1), k)
        top_matches = _select_top_k(
            top_matches.drop("rank").unionByName(additional_matches), k
        )
    return top_matches.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _TileLayout:
    """Banded candidates, with the partition counts for the queries and for each band."""

    candidates: DataFrame
    rotation: Broadcast
    blocks: int
    shards_per_band: int

    def search(self, queries: DataFrame, bands: range, k: int) -> DataFrame:
        """Return each tile's top matches that reach a query's ``floor``, up to ``last_band``."""
        rotation = self.rotation
        tile_keys = ("block", "band", "shard")

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, rotation.value, k)

        tiled_queries = (
            queries.withColumn(
                "block", F.expr(f"pmod(hash(vec_id, version), {self.blocks})")
            )
            .withColumn("band", F.expr(f"explode(sequence({bands.start}, last_band))"))
            .withColumn(
                "shard", F.expr(f"explode(sequence(0, {self.shards_per_band - 1}))")
            )
        )
        tiled_candidates = (
            self.candidates.filter(F.col("band").between(bands[0], bands[-1]))
            .withColumn("shard", F.expr(f"pmod(hash(row_no), {self.shards_per_band})"))
            .withColumn("block", F.expr(f"explode(sequence(0, {self.blocks - 1}))"))
        )
        cogrouped = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_candidates.groupBy(*tile_keys)
        )
        return cogrouped.applyInArrow(search_tile, _MATCH_SCHEMA)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, and add the L2 norm as ``length``."""
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    return (
        rows.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .withColumn("length", norm)
    )


def _assign_norm_bands(
    candidates: DataFrame, row_count: int, n_bands: int
) -> DataFrame:
    """Add ``band``, with 0 for the largest norms. Duplicate vectors may span several bands."""
    rows = candidates.withColumn("shortness", -F.col("length"))
    boundaries = sample_range_boundaries(
        rows, [], ["shortness", "row_no"], row_count, n_bands
    )
    ranged = (
        boundaries.assign(rows)
        if boundaries
        else rows.withColumn("_range_no", F.lit(0))
    )
    return ranged.select(*candidates.columns, F.col("_range_no").alias("band"))


def _with_score_thresholds(
    queries: DataFrame, found: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add each query's current k-th score as ``floor``, and the ``last_band`` that can reach it."""
    kth_scores = found.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "version", "score"
    )
    eligible_bands = [
        F.when(
            F.col("length") * max_norm * (1 + _ROUNDING_TOLERANCE) >= F.col("floor"),
            band,
        )
        for band, max_norm in candidates.groupBy("band").max("length").collect()
    ]
    return (
        queries.join(kth_scores, ["vec_id", "version"], "left")
        .select(*queries.columns, F.coalesce("score", F.lit(-np.inf)).alias("floor"))
        .withColumn("last_band", F.array_max(F.array(F.lit(0), *eligible_bands)))
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _compute_singular_vectors(candidates: DataFrame, width: int) -> np.ndarray:
    """Compute the candidates' right singular vectors, as columns, from their summed Gram matrix."""
    sums = (
        candidates.mapInArrow(
            partial(_compute_gram_matrix, width), "cell long, product double"
        )
        .groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    gram = np.zeros(width * width)
    gram[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    return np.linalg.svd(gram.reshape(width, width))[0]


def _compute_gram_matrix(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = _to_matrix(batch["vector"], width).astype(float)
        gram += vectors.T @ vectors
    yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


class _TileVectors:
    """A tile's rotated query or candidate vectors, with residual norms at each of ``stops``."""

    def __init__(self, rows: pa.Table, rotation: np.ndarray):
        width = len(rotation)
        self.stops = sorted({0, width // 2, 3 * width // 4, 7 * width // 8, width})
        self.ids = rows["vec_id"].to_numpy()
        self.exact = _to_matrix(rows["vector"], width)
        self.rotated = self.exact @ rotation
        self.rests = {
            stop: np.linalg.norm(self.rotated[:, stop:], axis=1) for stop in self.stops
        }
        self.lengths = self.rests[0]


def _search_tile(
    block: pa.Table, shard: pa.Table, rotation: np.ndarray, k: int
) -> pa.Table:
    queries = _TileVectors(block, rotation)
    candidates = _TileVectors(shard, rotation)
    scan_order = np.argsort(-candidates.lengths)
    lower_bounds = block["floor"].to_numpy()
    batches = np.array_split(np.arange(len(block)), 1 + len(block) // QUERY_BATCH_SIZE)
    query_indices, candidate_ids, scores = np.hstack(
        [
            _scan_candidates(queries, batch, lower_bounds, candidates, scan_order, k)
            for batch in batches
        ]
    )
    versions = block["version"].to_numpy()[query_indices]
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "version": versions,
            "vec_id": candidate_ids,
            "score": scores,
        }
    )


def _scan_candidates(
    queries: _TileVectors,
    active: np.ndarray,
    lower_bounds: np.ndarray,
    candidates: _TileVectors,
    scan_order: np.ndarray,
    k: int,
) -> np.ndarray:
    """Scan candidates by descending norm and return the top matches of the ``active`` queries.

    The result has three rows: query index, candidate id and score.
    """
    top_k = np.empty((3, 0), np.int64)
    kth_scores = lower_bounds.copy()
    offset = 0
    while offset < len(scan_order):
        # Chunks start small, as nothing can be pruned before the first scores are known.
        chunk = scan_order[
            offset : offset + min(CANDIDATE_BATCH_SIZE, max(offset, 2 * k))
        ]
        offset += len(chunk)
        upper_bounds = queries.lengths[active] * candidates.lengths[chunk[0]]
        thresholds = kth_scores[active] - _ROUNDING_TOLERANCE * upper_bounds
        active = active[upper_bounds >= thresholds]
        thresholds = thresholds[upper_bounds >= thresholds]
        if not len(active):
            break
        query_indices, candidate_indices = _prune_pairs(
            queries, active, candidates, chunk, thresholds
        )
        scores = _exact_scores(queries, query_indices, candidates, candidate_indices)
        matches = np.stack([query_indices, candidates.ids[candidate_indices], scores])
        top_k = np.hstack([top_k, matches[:, scores >= kth_scores[query_indices]]])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = 1 + np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        kth_scores[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return top_k


def _prune_pairs(
    queries: _TileVectors,
    active: np.ndarray,
    candidates: _TileVectors,
    chunk: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Accumulate partial inner products until few pairs can still reach their query's threshold."""
    partial_sums = np.zeros((len(active), len(chunk)))
    for start, stop in pairwise(queries.stops):
        partial_sums += (
            queries.rotated[active, start:stop]
            @ candidates.rotated[chunk, start:stop].T
        )
        residual_bounds = np.outer(
            queries.rests[stop][active], candidates.rests[stop][chunk]
        )
        may_qualify = partial_sums + residual_bounds >= thresholds[:, None]
        if np.count_nonzero(may_qualify) <= _SPARSE_PAIR_RATIO * partial_sums.size:
            break
    rows, columns = np.nonzero(may_qualify)
    query_indices = active[rows]
    candidate_indices = chunk[columns]
    is_not_self = queries.ids[query_indices] != candidates.ids[candidate_indices]
    return query_indices[is_not_self], candidate_indices[is_not_self]


def _exact_scores(
    queries: _TileVectors,
    asked: np.ndarray,
    candidates: _TileVectors,
    found: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(asked), np.int64)
    batch_size = max(1, (1 << 18) // queries.stops[-1])
    for start in range(0, len(asked), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.exact[asked[batch]]
        right = candidates.exact[found[batch]]
        scores[batch] = np.einsum("ij,ij->i", left, right)
    may_overflow = queries.lengths[asked] * candidates.lengths[found] > _INT64_MAX / 2
    for pair in np.flatnonzero(may_overflow):
        left = queries.exact[asked[pair]]
        right = candidates.exact[found[pair]]
        scores[pair] = max(
            ~_INT64_MAX, min(_INT64_MAX, left.astype(object) @ right.astype(object))
        )
    return scores
