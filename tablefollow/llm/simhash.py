"""Near-duplicate detection by SimHash, with an inverted index on the fingerprints' bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has one posting list per (position, byte). Pairs that co-occur in at least that many lists
become candidates and are verified against the exact distance.

A global index would have only 2,048 posting lists, so it is partitioned into buckets (the ``cell``
column) keyed by a subset of the bytes. A near-duplicate pair has at least half of its matching
bytes in one half of the fingerprint, so every such byte combination is used as a bucket key. Hot
buckets are split on additional bytes. No near-duplicate pair is missed, and a task emits at most
one edge per fingerprint it holds.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablefollow.llm.arrays import (
    changes,
    make_rowwise_udf,
    slices_by_weight,
    expand_spans,
)
from tablefollow.llm.components import label_components
from tablefollow.llm.documents import (
    document_identity,
    materialize,
    text_bytes,
    with_documents,
)
from tablefollow.operators.skew import find_hot_keys

SEED = 42
HOT_BUCKET_THRESHOLD = 256
ENTRIES_PER_SHARD = 100_000
TALLIES_PER_BATCH = 1 << 20


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of the text's word shingles as a signed long, lowercasing A-Z first.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text or one with no
    words hashes to zero.
    """
    return make_rowwise_udf(partial(_compute_simhash, shingle_words), "long")(
        text_bytes()
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Each output row has ``doc_id``, ``identity``, ``fingerprint``, ``component_id`` (the cluster's
    smallest id) and ``is_first`` (whether it is that document). Other input columns are ignored.

    Null and empty texts have fingerprint zero and are clustered like any other; texts may be of
    any length. Duplicate rows get identical results. Null ids sort last, so ``component_id`` is
    null only if every id in the cluster is null. Empty input produces empty output.
    """
    fingerprints, labels, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, hot_threshold
    )
    # Both join keys can be skewed: near duplicates share a label, exact duplicates a fingerprint.
    node_clusters = find_hot_keys(labels, ["label"]).join(
        labels, clusters, spread_by="node"
    )
    clustered = find_hot_keys(fingerprints, ["node"]).join(
        fingerprints, node_clusters, spread_by="identity"
    )
    return clustered.selectExpr(
        "doc_id",
        "identity",
        "node AS fingerprint",
        "component_id",
        "identity = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each :func:`find_near_duplicates` cluster, with all its columns."""
    _, _, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, HOT_BUCKET_THRESHOLD
    )
    return with_documents(clusters.selectExpr("first AS identity"), docs).select(
        "row.*"
    )


def find_similarity_edges(
    nodes: DataFrame, max_distance: int, hot_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in the ``node`` column.

    The edges give the same connected components as all pairs within ``max_distance`` would. A
    bucket is hot if its size exceeds twice the expected size by more than ``hot_threshold``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be between 0 and 7, or no byte is sure to agree"
        )
    matches, n_nodes = 8 - max_distance, nodes.count()
    key_bytes = (matches + 1) // 2
    coarse_masks = _build_byte_masks(range(4), key_bytes) + _build_byte_masks(
        range(4, 8), key_bytes
    )
    fine_masks = _build_byte_masks(range(8), matches)

    bucket_key = F.expr("node & mask")
    entries = nodes.select(
        "node", F.explode(_long_array_literal(coarse_masks)).alias("mask")
    ).withColumn("cell", bucket_key)
    is_hot = F.col("count") > hot_threshold + 2 * n_nodes // 256**key_bytes
    hot_buckets = materialize(entries.groupBy("mask", "cell").count().filter(is_hot))
    split_masks = F.filter(
        _long_array_literal(fine_masks),
        lambda mask: mask.bitwiseAND(F.col("mask")) == F.col("mask"),
    )
    masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(split_masks)

    def build_edges(shard: pa.Table) -> pa.Table:
        return _link_shard(shard, max_distance)

    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(4 * n_partitions, n_nodes * len(coarse_masks) // ENTRIES_PER_SHARD)
    return (
        entries.join(hot_buckets, ["mask", "cell"], "left")
        .select("node", F.explode(masks).alias("mask"))
        .groupBy(F.pmod(F.xxhash64("mask", bucket_key), F.lit(n_shards)))
        .applyInArrow(build_edges, "a long, b long")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints (``node``), each node's ``label`` and each label's first document."""
    fingerprints = materialize(
        docs.select(
            "doc_id", document_identity(), fingerprint(shingle_words).alias("node")
        )
    )
    first_doc_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.min("identity").alias("identity"),
    ]
    nodes = materialize(fingerprints.groupBy("node").agg(*first_doc_aggs))
    labelled = materialize(
        label_components(
            nodes, find_similarity_edges(nodes, max_distance, hot_threshold)
        )
    )
    clusters = materialize(
        labelled.groupBy("label")
        .agg(*first_doc_aggs)
        .toDF("label", "component_id", "first")
    )
    return fingerprints, labelled.select("node", "label"), clusters


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles], "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int.from_bytes(np.packbits(majority), "little", signed=True)


def _build_byte_masks(positions: Iterable[int], count: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``count`` byte positions."""
    return [
        int.from_bytes(
            [255 * (byte in selected) for byte in range(8)], "little", signed=True
        )
        for selected in combinations(positions, count)
    ]


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within this shard."""
    nodes, node_indices = np.unique(shard["node"].to_numpy(), return_inverse=True)
    masks, mask_indices = np.unique(shard["mask"].to_numpy(), return_inverse=True)
    mask_indices, node_indices = np.divmod(
        np.unique(mask_indices * len(nodes) + node_indices), len(nodes)
    )
    fingerprints = nodes[node_indices].view(np.uint64)
    masks = masks[mask_indices].view(np.uint64)

    roots = np.arange(len(nodes))
    for left, right in _generate_candidate_pairs(
        fingerprints, masks, matches=8 - max_distance
    ):
        is_similar = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_sets(
            roots, node_indices[left[is_similar]], node_indices[right[is_similar]]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _generate_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of entry pairs that share a bucket and match in at least ``matches`` bytes."""
    size = len(fingerprints)
    # Even if the bucket key guarantees enough matches, one posting list is needed to produce pairs.
    lowest_byte = (masks & -masks) * np.uint64(255)
    unindexed_masks = np.where(
        np.bitwise_count(masks) >= 8 * matches, masks ^ lowest_byte, masks
    )
    required_matches = matches - np.bitwise_count(unindexed_masks) // 8

    postings = np.empty((8, size), np.int64)
    next_offsets = np.empty_like(postings)
    remaining_counts = np.empty_like(postings)
    for position in range(8):
        byte_mask = np.uint64(255 << 8 * position)
        keys = fingerprints & (masks | byte_mask)
        postings[position] = order = np.lexsort((keys, masks))
        list_ids = np.cumsum(changes(masks[order], keys[order]))
        next_indices = np.arange(1, size + 1)
        next_offsets[position, order] = position * size + next_indices
        remaining_counts[position, order] = (
            np.searchsorted(list_ids, list_ids, side="right") - next_indices
        )
        remaining_counts[position, unindexed_masks & byte_mask != 0] = 0

    for batch in slices_by_weight(remaining_counts.sum(axis=0), TALLIES_PER_BATCH):
        lengths = remaining_counts[:, batch].ravel()
        left = np.repeat(np.tile(np.arange(batch.start, batch.stop), 8), lengths)
        right = postings.ravel()[expand_spans(next_offsets[:, batch].ravel(), lengths)]
        pairs, match_counts = np.unique(left * size + right, return_counts=True)
        yield np.divmod(pairs[match_counts >= required_matches[pairs // size]], size)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the pairs; ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
