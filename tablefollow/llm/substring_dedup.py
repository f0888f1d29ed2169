"""Exact substring deduplication, with one suffix array per shard.

A *window* is a substring of the minimum length. Identical windows must land in the same shard, so
they are partitioned by content. Each window has an *anchor* (a minimizer: a short substring chosen
from the window's content alone) and is routed to that anchor's bucket (the ``home`` column), the
corpus segment where the anchor is first stored. Adjacent windows of a duplicated passage share a
bucket and are shuffled as one *fragment*. A window whose anchor occurs only once in the corpus
cannot have a duplicate and is not shuffled.

Very frequent (hot) anchors would skew their buckets. Their windows are routed a second time, with
the whole window as the anchor, and their fragments are deduplicated first. Hashes are used only
for routing; equality is always checked on the bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64,
    mask_first_bytes,
    hash_windows,
    concat_bytes,
    make_rowwise_udf,
    expand_spans,
)
from tablefollow.llm.blocks import Blocks, BlockQuery
from tablefollow.llm.burrows_wheeler import group_equal_substrings
from tablefollow.llm.documents import (
    IDENTITY_TYPE,
    join_results,
    document_identity,
    materialize,
    text_bytes,
)
from tablefollow.workspace import create_intermediate_folder, removing_intermediates

BLOCK_BYTES = 2 << 20
CHUNK_BYTES = 1 << 18
SHARD_BYTES = 1 << 17
HOT_BUCKET_THRESHOLD = 32

_BUCKETS_PER_BLOCK = 1 << 20
_ALONE, _CROWDED, _FIRST_HOME = 0, 1, 2
_FRAGMENT_SCHEMA = f"identity {IDENTITY_TYPE}, start long, home long, data binary"
_SPAN_SCHEMA = f"identity {IDENTITY_TYPE}, start long, end long"
_REMOVAL_RESULT_SCHEMA = (
    "spans array<struct<start: long, end: long>>, bytes binary, text string"
)


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, crowd: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never cross documents,
    may overlap, and are matched against the original input. Every row is returned with

    * ``removed_spans``: the maximal removed ranges, as end-exclusive byte offsets;
    * ``kept_bytes``: the remaining bytes;
    * ``kept_text``: the remaining bytes as text, dropping partially removed characters.

    These replace input columns of the same names. A null text has no bytes and stays null; texts
    may be of any length. Null ids sort last, different texts with the same id are ordered by hash,
    and rows with the same id and text count as one document and get the same result. Empty input
    produces empty output. ``crowd`` is the hot-anchor threshold, the maximum number of occurrences
    of an anchor routed to one bucket; it affects only the execution plan.
    """
    if not 1 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 1 and 10,000")
    folder = create_intermediate_folder(docs.sparkSession)
    with removing_intermediates():
        spans = _find_repeated_spans(docs, min_bytes, crowd).groupBy("identity")
        sorted_spans = F.sort_array(F.collect_set(F.array("start", "end"))).alias(
            "removed_spans"
        )
        duplicate_spans = materialize(spans.agg(sorted_spans), folder)

    affected_text = F.when(F.col("removed_spans").isNotNull(), text_bytes())
    result = make_rowwise_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
        affected_text, F.col("removed_spans")
    )
    return join_results(docs, duplicate_spans).withColumns(
        {
            "removed_spans": result["spans"],
            "kept_bytes": F.coalesce(result["bytes"], text_bytes()),
            "kept_text": F.coalesce(result["text"], F.col("text")),
        }
    )


def _find_repeated_spans(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows."""
    anchor_router = _Router(
        length, anchor_bytes=(length + 2) // 3, home_bytes=2048, crowd=crowd
    )
    window_router = _Router(length, anchor_bytes=length, home_bytes=128, crowd=None)

    fragments = _route_fragments(_split_into_chunks(docs, length), anchor_router)
    hot_fragments, hot_duplicates = _deduplicate_fragments(
        fragments.filter(f"home = {_CROWDED}")
    )
    rerouted, rerouted_duplicates = _deduplicate_fragments(
        _route_fragments(hot_fragments.drop("home"), window_router)
    )
    routed = fragments.filter(f"home != {_CROWDED}").unionByName(rerouted)

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, length)

    n_shards = 1 + (routed.agg(F.sum(F.length("data"))).first()[0] or 0) // SHARD_BYTES
    spans = routed.groupBy(F.pmod(F.xxhash64("home"), F.lit(n_shards))).applyInArrow(
        find_repeats, _SPAN_SCHEMA
    )
    return (
        materialize(spans).unionByName(hot_duplicates).unionByName(rerouted_duplicates)
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded chunks that overlap so that each window lies in exactly one."""
    return (
        docs.select(document_identity(), text_bytes().alias("data"))
        .filter(f"length(data) >= {length}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(data) - {length}, {CHUNK_BYTES})) AS start",
        )
        .withColumn(
            "data", F.expr(f"substring(data, start + 1, {CHUNK_BYTES + length - 1})")
        )
    )


def _route_fragments(chunks: DataFrame, router: "_Router") -> DataFrame:
    """Materialize the fragments of all potentially duplicated windows, each with its bucket."""
    folder = create_intermediate_folder(chunks.sparkSession)
    with removing_intermediates():
        blocks = Blocks.of(chunks, BLOCK_BYTES)
        anchors_per_byte = 2 / (router.length - router.anchor_bytes + 2)
        query = BlockQuery(
            router.ask, (np.add, np.minimum), router.conclude, anchors_per_byte
        )
        fragments = blocks.apply(
            router.fragments, _FRAGMENT_SCHEMA, blocks.answers(query)
        )
        return materialize(fragments, folder, compression="zstd")


def _deduplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct fragment, and the spans of its duplicates."""
    earliest = F.min(F.struct("identity", "start")).alias("place")
    deduplicated = (
        fragments.groupBy("home", "data")
        .agg(earliest)
        .select("place.*", "home", "data")
    )
    deduplicated = materialize(deduplicated, compression="zstd")
    spans = fragments.selectExpr("identity", "start", "start + length(data) AS end")
    return deduplicated, spans.join(deduplicated, ["identity", "start"], "left_anti")


@dataclass(frozen=True)
class _Router:
    """Computes the anchors of a block's windows and splits the block into fragments by bucket."""

    length: int
    anchor_bytes: int
    home_bytes: int
    crowd: int | None

    def ask(self, block: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the block's distinct anchors, each with its local count and first bucket."""
        starts, _, anchors = self._runs(*concat_bytes(block["data"]))
        order = np.argsort(anchors)
        group_starts = np.flatnonzero(changes(anchors[order]))
        buckets = np.minimum.reduceat(starts[order], group_starts) // self.home_bytes
        buckets += _FIRST_HOME + block["block"][0].as_py() * _BUCKETS_PER_BLOCK
        return anchors[order[group_starts]], [
            np.diff(group_starts, append=len(order)),
            buckets,
        ]

    def conclude(self, counts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return each anchor's bucket, or a sentinel: ``_ALONE`` if unique, ``_CROWDED`` if hot."""
        if self.crowd is not None:
            buckets = np.where(counts > self.crowd, _CROWDED, buckets)
        return np.where(counts == 1, _ALONE, buckets)

    def fragments(self, block: pa.Table, anchor_buckets: np.ndarray) -> pa.Table:
        """Merge adjacent windows with the same bucket, at most ``2 * home_bytes`` per fragment."""
        data, offsets = concat_bytes(block["data"])
        starts, counts, anchors = self._runs(data, offsets)
        buckets = anchor_buckets[np.unique(anchors, return_inverse=True)[1]]
        run_starts = np.flatnonzero(
            changes(buckets, np.searchsorted(offsets, starts, side="right"))
        )
        starts, buckets, counts = (
            starts[run_starts],
            buckets[run_starts],
            np.add.reduceat(counts, run_starts),
        )

        max_windows = 2 * self.home_bytes
        n_fragments = np.where(buckets == _ALONE, 0, -(-counts // max_windows))
        ends = np.repeat(starts + counts, n_fragments)
        starts = np.repeat(starts, n_fragments) + max_windows * expand_spans(
            np.zeros_like(n_fragments), n_fragments
        )
        ends = np.minimum(ends, starts + max_windows) + self.length - 1
        rows = np.searchsorted(offsets, starts, side="right") - 1
        texts = [
            data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
        ]
        return pa.table(
            {
                "identity": _take_identities(block, rows),
                "start": block["start"].to_numpy()[rows] + starts - offsets[rows],
                "home": np.repeat(buckets, n_fragments),
                "data": pa.array(texts, pa.binary()),
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor hash of each run of windows that share an anchor."""
        windows = expand_spans(offsets[:-1], np.diff(offsets) - self.length + 1)
        positions = self._anchor_places(data).take(windows)
        run_starts = np.flatnonzero(changes(positions))
        anchors = hash_windows(data, positions[run_starts], self.anchor_bytes)
        return windows[run_starts], np.diff(run_starts, append=len(windows)), anchors

    def _anchor_places(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset: the leftmost position with the smallest prefix hash.

        A 16-bit hash and a 16-bit offset are packed into one integer, so that a sliding minimum
        finds both.
        """
        n_candidates = self.length - self.anchor_bytes + 1
        prefixes = sliding_uint64(data)
        positions = np.empty(len(data) - self.length + 1, np.int32)
        local_offsets = np.arange(1 << 16, dtype=np.uint32)
        step = (1 << 16) - n_candidates + 1
        for start in range(0, len(positions), step):
            count = min(step, len(positions) - start)
            hashes = mask_first_bytes(
                prefixes[start : start + count + n_candidates - 1], self.anchor_bytes
            )
            minima = ((hashes * GOLDEN_GAMMA) >> 48).astype(
                np.uint32
            ) << 16 | local_offsets[: len(hashes)]
            covered = 1
            while covered < n_candidates:
                shift = min(covered, n_candidates - covered)
                minima = np.minimum(minima[:-shift], minima[shift:])
                covered += shift
            positions[start : start + count] = (minima & 0xFFFF) + start
        return positions


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans of the shard's windows that also occur earlier in the corpus."""
    data, offsets = concat_bytes(shard["data"])
    sizes = np.diff(offsets)
    starts = shard["start"].to_numpy()
    identities = np.column_stack(
        [field.to_numpy() for field in shard["identity"].flatten()]
    )
    doc_ranks = np.unique(identities, axis=0, return_inverse=True)[1].ravel()

    invalid_position = np.iinfo(np.int64).max
    positions = expand_spans((doc_ranks << 32) + starts, sizes)
    positions[
        expand_spans(offsets[1:] - length + 1, np.full(len(sizes), length - 1))
    ] = invalid_position

    suffixes, group_ids = group_equal_substrings(data, length)
    positions = positions[suffixes]
    earliest = np.minimum.reduceat(positions, np.flatnonzero(changes(group_ids)))
    repeats = np.sort(
        suffixes[(positions > earliest[group_ids]) & (positions < invalid_position)]
    )

    rows = np.searchsorted(offsets, repeats, side="right") - 1
    run_starts = np.flatnonzero(changes(rows, repeats - np.arange(len(repeats))))
    rows = rows[run_starts]
    span_starts = starts[rows] + repeats[run_starts] - offsets[rows]
    span_ends = span_starts + np.diff(run_starts, append=len(repeats)) + length - 1
    return pa.table(
        {
            "identity": _take_identities(shard, rows),
            "start": span_starts,
            "end": span_ends,
        }
    )


def _take_identities(table: pa.Table, rows: np.ndarray) -> pa.Array:
    fields = table["identity"].combine_chunks().take(rows).flatten()
    return pc.make_struct(*fields, field_names=["id", "content"])


def _remove_spans(data: bytes | None, spans: list[list[int]] | None) -> tuple:
    """Merge sorted spans and remove them from the text."""
    if spans is None:
        return [], None, None
    merged, segments, position = [], [], 0
    for start, end in spans:
        if start > position or not merged:
            segments.append(data[position:start])
            merged.append((start, end))
        position = max(position, end)
        merged[-1] = (merged[-1][0], position)
    segments.append(data[position:])
    return (
        merged,
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )
