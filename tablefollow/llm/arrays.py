"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_PYTHON_BATCH_ROWS = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def make_rowwise_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF that converts to Python objects in small chunks."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _PYTHON_BATCH_ROWS):
            values = [
                column.slice(start, _PYTHON_BATCH_ROWS).to_pylist()
                for column in columns
            ]
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, spark_type)


def concat_bytes(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each value's offset, with the total length appended."""
    combined = values.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        combined.offset : combined.offset + len(combined) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in order."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(changes((np.cumsum(weights) - weights) // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_first_bytes(lanes: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Keep only the first ``byte_counts`` bytes of each :func:`sliding_uint64` value."""
    return lanes & _LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans may be empty."""
    lanes = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    lane_counts = np.maximum(1, (lengths + 7) >> 3)
    for chunk in slices_by_weight(lane_counts, 1 << 15):
        counts = lane_counts[chunk]
        offsets = 8 * expand_spans(np.zeros_like(counts), counts)
        values = lanes[np.repeat(starts[chunk], counts) + offsets]
        remaining = np.repeat(lengths[chunk], counts) - offsets
        mixed = mix64(
            mask_first_bytes(values, remaining)
            + (remaining + 1).astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[chunk] = np.add.reduceat(mixed, np.cumsum(counts) - counts)
    return hashes


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length``-byte window at each start offset."""
    lanes = sliding_uint64(data)
    hashes = np.full(len(starts), GOLDEN_GAMMA)
    for chunk_start in range(0, len(starts), 1 << 14):
        chunk = slice(chunk_start, chunk_start + (1 << 14))
        for offset in range(0, length, 8):
            values = mask_first_bytes(lanes[offset:][starts[chunk]], length - offset)
            hashes[chunk] = mix64(hashes[chunk] + values)
    return hashes
