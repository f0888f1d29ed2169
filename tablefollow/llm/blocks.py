"""Corpus-wide aggregation for keys whose cardinality is too high for one Spark row per key.

Texts are stored in blocks of a few megabytes. Each block emits a request containing its distinct
64-bit keys and their partial aggregates. Requests are partitioned by key range and shuffled as
compressed arrays; each range reduces the values by key and sends the results back. A key is sent
once per block regardless of its frequency, so hot keys cause no skew. When there are more ranges
than ``fan_out``, requests pass through intermediate combiners (relays), so that arrays stay long
and no group grows larger than a key range.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.arrays import changes, slices_by_weight
from tablefollow.llm.documents import materialize

KEYS_PER_RANGE = 1_500_000
FAN_OUT = 1024
BLOCKS_PER_TASK = 1 << 16

_REQUEST_SCHEMA = "asker long, key_range long, keys binary, amounts binary"
_RESPONSE_SCHEMA = "asker long, key_range long, answer binary"

# Parquet settings for rows that are large and already compressed.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class BlockQuery:
    """A keyed aggregation to run across all blocks.

    ``ask`` maps a block's rows to sorted distinct keys and one value array per associative reducer
    in ``folds``. ``conclude`` maps each key's corpus-wide aggregates to its final result.
    ``keys_per_byte`` estimates the number of keys per byte of text and is used to size key ranges.
    """

    ask: Callable[[pa.Table], tuple[np.ndarray, Sequence[np.ndarray]]]
    folds: tuple[np.ufunc, ...]
    conclude: Callable[..., np.ndarray]
    keys_per_byte: float


@dataclass(frozen=True)
class Blocks:
    """Materialized blocks of rows. Each row holds its text in the binary column ``data``."""

    table: DataFrame
    n_bytes: int
    fan_out: int = FAN_OUT

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int) -> "Blocks":
        """Materialize rows in blocks without a shuffle, adding a ``block`` ID to each row."""
        schema = "block long, n_bytes long, rows binary"
        table = materialize(
            df.mapInArrow(partial(_serialize_blocks, block_bytes), schema),
            **_PACKED_WRITE_OPTIONS,
        )
        return cls(table, table.agg(F.sum("n_bytes")).first()[0] or 0)

    def answers(self, question: BlockQuery) -> DataFrame:
        """Run the query and materialize each block's responses for :meth:`apply`."""

        def aggregate_range(range_requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(range_requests)
            return merged.reply(question.conclude(*merged.fold(question.folds)))

        requests, relay_stages = self._send(question)
        responses = requests.groupBy("key_range").applyInArrow(
            aggregate_range, _RESPONSE_SCHEMA
        )
        for relay_requests, bits in reversed(relay_stages):
            grouped_responses = responses.groupBy(
                F.shiftright("key_range", bits), "asker"
            )
            cogrouped = relay_requests.groupBy("key_range", "relay").cogroup(
                grouped_responses
            )
            responses = cogrouped.applyInArrow(_route_responses, _RESPONSE_SCHEMA)
        return materialize(responses, **_PACKED_WRITE_OPTIONS)

    def census(self, question: BlockQuery) -> tuple[int, int]:
        """Return the number of distinct keys with a nonzero result and the sum of those results."""

        def summarize(requests: pa.Table) -> pa.Table:
            results = question.conclude(*_MergedRequests(requests).fold(question.folds))
            return pa.table(
                {"keys": [np.count_nonzero(results)], "total": [results.sum()]}
            )

        range_groups = self._send(question)[0].groupBy("key_range")
        totals_df = (
            range_groups.applyInArrow(summarize, "keys long, total long")
            .groupBy()
            .sum()
        )
        n_keys, total = materialize(totals_df).first()
        return n_keys or 0, total or 0

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *answers: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block's rows and one result array per query, in key order."""
        query_ids = range(len(answers))

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            results = [
                _concat_in_key_order(responses.filter(pc.equal(responses["number"], i)))
                for i in query_ids
            ]
            return func(_deserialize_block(block["rows"][0]), *results)

        responses = answers[0].withColumn("number", F.lit(0))
        for query_id in query_ids[1:]:
            responses = responses.union(
                answers[query_id].withColumn("number", F.lit(query_id))
            )
        cogrouped = self.table.groupBy("block").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(process_block, schema)

    def _send(
        self, question: BlockQuery
    ) -> tuple[DataFrame, list[tuple[DataFrame, int]]]:
        """Return requests by final key range, and each relay stage's input and added bit count."""
        n_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_ranges = max(
            2,
            n_partitions,
            int(self.n_bytes * question.keys_per_byte) // KEYS_PER_RANGE,
        )
        total_bits = (n_ranges - 1).bit_length()
        stage_bits = (self.fan_out - 1).bit_length()
        prefix_bits = min(total_bits, stage_bits)
        requests = self.table.mapInArrow(
            partial(_emit_requests, question, prefix_bits), _REQUEST_SCHEMA
        )
        relay_stages = []
        while prefix_bits < total_bits:
            bits = min(stage_bits, total_bits - prefix_bits)
            relay_id = F.pmod(
                F.xxhash64("asker"), F.lit(1 << (total_bits - prefix_bits))
            )
            relay_requests = materialize(
                requests.withColumn("relay", relay_id), **_PACKED_WRITE_OPTIONS
            )
            requests = relay_requests.groupBy("key_range", "relay").applyInArrow(
                _make_request_combiner(question, prefix_bits + bits), _REQUEST_SCHEMA
            )
            relay_stages.append((relay_requests, bits))
            prefix_bits += bits
        return requests, relay_stages


class _MergedRequests:
    """The merged requests of one shuffle group, with their distinct ``keys``."""

    def __init__(self, asked: pa.Table):
        parts = [
            np.cumsum(_decompress_int64(deltas).view(np.uint64))
            for deltas in asked["keys"]
        ]
        keys = np.concatenate(parts)
        self._asked = asked
        self._ends = np.cumsum([len(part) for part in parts])
        self._order = np.argsort(keys, kind="stable")
        keys = keys[self._order]
        self._is_first = changes(keys)
        self.keys = keys[self._is_first]

    def fold(self, reducers: Sequence[np.ufunc]) -> list[np.ndarray]:
        """Reduce the values by key, returning one array per reducer."""
        parts = [
            _decompress_int64(part).reshape(len(reducers), -1)
            for part in self._asked["amounts"]
        ]
        starts = np.flatnonzero(self._is_first)
        return [
            reducer.reduceat(values[self._order], starts)
            for reducer, values in zip(reducers, np.hstack(parts), strict=True)
        ]

    def reply(self, answers: np.ndarray) -> pa.Table:
        """Build one response per request, containing the results for that request's keys."""
        scattered = np.empty(len(self._order), np.int64)
        scattered[self._order] = answers[np.cumsum(self._is_first) - 1]
        packed = pa.array(
            [_compress_int64(part) for part in np.split(scattered, self._ends[:-1])],
            pa.binary(),
        )
        return self._asked.select(["asker", "key_range"]).append_column(
            "answer", packed
        )


def _emit_requests(
    question: BlockQuery, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, rows in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            keys, values = question.ask(_deserialize_block(rows))
            yield from _partition_by_key_range(
                block_id, keys, values, bits
            ).to_batches()


def _make_request_combiner(
    question: BlockQuery, bits: int
) -> Callable[[pa.Table], pa.Table]:
    def combine_requests(asked: pa.Table) -> pa.Table:
        merged = _MergedRequests(asked)
        relay_id = asked["relay"][0].as_py()
        return _partition_by_key_range(
            relay_id, merged.keys, merged.fold(question.folds), bits
        )

    return combine_requests


def _route_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(asked).reply(_concat_in_key_order(answers))


def _partition_by_key_range(
    requester_id: int, keys: np.ndarray, values: Sequence[np.ndarray], bits: int
) -> pa.Table:
    """Build one request per distinct ``bits``-bit key prefix, with delta-encoded keys."""
    key_ranges = (keys >> np.uint64(64 - bits)).astype(np.int64)
    stacked = np.stack(values)
    starts = np.flatnonzero(changes(key_ranges))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "asker": np.full(len(parts), requester_id, np.int64),
            "key_range": key_ranges[starts],
            "keys": pa.array(
                [_compress_int64(deltas[part]) for part in parts], pa.binary()
            ),
            "amounts": pa.array(
                [_compress_int64(stacked[:, part].ravel()) for part in parts],
                pa.binary(),
            ),
        }
    )


def _concat_in_key_order(answers: pa.Table) -> np.ndarray:
    parts = map(_decompress_int64, answers.sort_by("key_range")["answer"])
    return np.concatenate([np.empty(0, np.int64), *parts])


def _compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that unused high bytes compress away."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes), level=1)


def _decompress_int64(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).view("<i8").ravel()


def _serialize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() * BLOCKS_PER_TASK)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sizes = pc.binary_length(batch["data"]).to_numpy().astype(np.int64)
        for part in slices_by_weight(sizes, block_bytes):
            block_id = next(block_ids)
            sink = pa.BufferOutputStream()
            rows = batch[part].append_column(
                "block", pa.repeat(block_id, part.stop - part.start)
            )
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            packed = sink.getvalue().to_pybytes()
            n_bytes = sizes[part].sum()
            yield pa.record_batch(
                {"block": [block_id], "n_bytes": [n_bytes], "rows": [packed]}
            )


def _deserialize_block(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
