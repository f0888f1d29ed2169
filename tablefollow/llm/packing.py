"""Pack documents into training sequences with dynamic programming, preserving their order.

Documents are concatenated into one token stream, which can be split at document boundaries, at
sentence boundaries or, as a last resort, within a long sentence. Cut points minimise the total
padding across all windows plus a penalty for splitting documents. The cost of reaching a cut is a
sliding-window minimum over earlier cuts, computed in amortised constant time by a monotonic queue.

The corpus is range-partitioned by sort key, and each range is split into runs of a few million
tokens. Runs are packed independently, at the cost of one partially filled sequence each. Range
boundaries are at fixed ranks, so the sequences depend only on the texts and their order, not on
file layout, input partitioning or the cluster.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefollow.functions.names import to_aliased_columns, quote, quote_all
from tablefollow.llm.arrays import expand_spans
from tablefollow.llm.documents import materialize
from tablefollow.llm.tokenizing import Encoder, default_tokenizer_file, load_vocabulary
from tablefollow.operators.ordered import compute_rank_boundaries
from tablefollow.operators.ranges import MAX_RANGES
from tablefollow.workspace import removing_intermediates

DOCUMENTS_PER_RANGE = 2048
RUN_TOKENS = 1 << 22

_IDS_PER_RANGE = 1 << 32
_SORT_COLUMNS = ("place", "tie")
_PIECE_SCHEMA = (
    "row_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Context window size, end-of-document token ID, and split penalties in padding tokens.

    Sentences longer than ``long_sentence`` tokens can be split at multiples of that length.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 16
    forced_penalty: int = 64
    long_sentence: int = 64


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    order: Sequence[str] = ("doc_id",),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents sorted by ``order``, returning one row per document piece.

    Each piece has the ``order`` columns, its ``start`` in the document and ``length``, the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``token_ids`` as little-endian uint32 values. ``row_id`` distinguishes duplicate rows. Row and
    sequence IDs increase with the sort order but are not consecutive. Other input columns are
    ignored, and an output column replaces any order column with the same name.

    Null or empty text yields only the end token; text length is unlimited. Nulls sort first, and
    ties are broken by a hash of the text. Every row is packed, including duplicates. Empty input
    returns an empty DataFrame.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(
        load_vocabulary(tokenizer_file or default_tokenizer_file())
    )
    rows = docs.select(
        F.struct(*quote_all(order)).alias("place"),
        F.xxhash64("text").alias("tie"),
        F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_range(batches, Encoder(*vocabulary.value), config)

    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    order_cols = [
        f"place.{quote(name)}"
        for name in order
        if name.lower() not in piece_schema.names
    ]
    return (
        _range_partition_and_sort(rows)
        .mapInArrow(pack_partition, StructType([rows.schema["place"], *piece_schema]))
        .select(*order_cols, *piece_schema.names)
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``piece_lengths`` and ``token_ids``.

    Each sequence is padded to the window size with ``end_id``, unless its length is a power of two.
    """
    sorted_pieces_sql = "sort_array(collect_list(struct(offset, length, token_ids)))"
    token_ids = F.expr(
        "aggregate(parts.token_ids, X'', (joined, ids) -> concat(joined, ids))"
    )
    padded = F.rpad(
        token_ids, 4 * config.window, F.lit(config.end_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *to_aliased_columns(
                parts=sorted_pieces_sql, is_power_of_two="bit_count(sum(length)) = 1"
            )
        )
        .select(
            "sequence_id",
            F.col("parts.length").alias("piece_lengths"),
            F.when(F.col("is_power_of_two"), token_ids)
            .otherwise(padded)
            .alias("token_ids"),
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost subset of ascending ``positions``, including the first and last.

    Consecutive cuts are at most ``window`` apart. The cost of a window is its padding plus the
    penalty at its end position. Ties are broken in favour of the later cut.
    """
    predecessors = [0] * len(positions)
    # Entries are (cost to reach the cut + position, position, index), in ascending order.
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > window:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _range_partition_and_sort(rows: DataFrame) -> DataFrame:
    """Create one sorted partition per ``_range_no``. Ranks are computed without shuffling text."""
    with removing_intermediates():
        keys = materialize(rows.select(*_SORT_COLUMNS))
        row_count = keys.count()
        rows_per_range = max(DOCUMENTS_PER_RANGE, ceil(row_count / MAX_RANGES))
        boundaries = compute_rank_boundaries(
            keys, _SORT_COLUMNS, row_count, rows_per_range
        )
    with_ranges = (
        boundaries.assign(rows)
        if boundaries
        else rows.withColumn("_range_no", F.lit(0))
    )
    num_partitions = boundaries.most_ranges if boundaries else 1
    return with_ranges.repartitionById(
        num_partitions, "_range_no"
    ).sortWithinPartitions(*_SORT_COLUMNS)


def _pack_range(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    row_count = sequence_count = 0
    for rows, encoded_docs in _runs(batches, encoder, config.end_id):
        base_id = rows["_range_no"][0].as_py() * _IDS_PER_RANGE
        token_ids = np.concatenate(encoded_docs).astype("<u4", copy=False)
        doc_offsets = np.cumsum([0, *map(len, encoded_docs)])
        candidates = _find_cut_points(
            token_ids, doc_offsets, encoder.ends_sentence, config
        )
        cuts = np.array(find_optimal_cuts(*candidates, config.window))
        sort_keys = rows["place"].combine_chunks()
        yield _build_piece_batch(
            sort_keys,
            token_ids,
            doc_offsets,
            cuts,
            base_id + row_count,
            base_id + sequence_count,
        )
        row_count += len(encoded_docs)
        sequence_count += len(cuts) - 1


def _runs(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    """Yield runs of consecutive rows with their token IDs, independent of batch boundaries."""
    rows, encoded_docs, token_count = [], [], 0
    for batch in batches:
        keys = batch.select(["place", "_range_no"])
        start = 0
        for end, token_ids in enumerate(encoder.encode(batch["text"]), start=1):
            encoded_docs.append(np.append(token_ids, np.uint32(end_id)))
            token_count += len(token_ids) + 1
            if token_count >= RUN_TOKENS:
                yield pa.Table.from_batches([*rows, keys[start:end]]), encoded_docs
                rows = []
                encoded_docs = []
                token_count = 0
                start = end
        rows.append(keys[start:])
    if encoded_docs:
        yield pa.Table.from_batches(rows), encoded_docs


def _find_cut_points(
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    ends_sentence: np.ndarray,
    config: PackingConfig,
) -> tuple[list[int], list[int]]:
    """Return all candidate cut positions and their penalties."""
    penalties = np.full(len(token_ids) + 1, -1, np.int32)
    penalties[1:][ends_sentence.take(token_ids, mode="clip")] = config.sentence_penalty
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    step = min(config.long_sentence, config.window)
    num_forced = (np.diff(boundaries) - 1) // step
    forced_cuts = np.repeat(boundaries[:-1], num_forced) + step * expand_spans(
        np.ones_like(num_forced), num_forced
    )
    penalties[forced_cuts] = config.forced_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_piece_batch(
    sort_keys: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_row_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * piece_offsets).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "place": sort_keys.take(doc_indices),
            "row_id": first_row_id + doc_indices,
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
