"""Score documents with an n-gram language model represented as a weighted backoff automaton.

The model contains every n-gram in the training set, so it is never collected on a single node. Each
block of documents fetches corpus-wide counts for only the n-grams it contains, builds that part of
the automaton, and traverses it.

Unigrams use add-one smoothing, with one count reserved for unknown words. Higher orders use
Dirichlet smoothing with the next lower order, ``P(w | h) = (c(hw) + m * P(w | h')) / (c(h) + m)``,
so the failure arc from history ``h`` has the backoff weight ``m / (c(h) + m)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    concat_bytes,
    mix64,
    expand_spans,
)
from tablefollow.llm.blocks import Blocks, BlockQuery
from tablefollow.llm.documents import materialize, text_bytes
from tablefollow.workspace import create_intermediate_folder, removing_intermediates

BLOCK_BYTES = 4 << 20
LANE_TOKENS = 128

_TOKENS_PER_BYTE = 0.2
_ROOT_STATE = 0
_END_TOKEN = np.uint64(0x5EED)
_SCORE_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, prior_strength: float = 2000.0
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row.

    Tokens are the ASCII-lowercased words followed by one end token, identified by 64-bit hashes.
    The result has ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` and ``score`` (log10 probabilities under the unigram and full models) and
    ``train_tokens``. Other input columns are ignored.

    Null or empty text yields a single end token; text length is unlimited. Each row is counted and
    scored separately, including duplicates and rows with null IDs. With no training rows, every
    token is unknown and all scores are zero. Empty input returns an empty DataFrame.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("order and prior_strength must be positive")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        F.concat(text_bytes(), F.lit(b" ")).alias("data"),
    )
    output_dir = create_intermediate_folder(docs.sparkSession)
    with removing_intermediates():
        blocks = Blocks.of(rows, BLOCK_BYTES)
        queries = [
            BlockQuery(
                partial(_count_ngrams, length), (np.add,), np.asarray, _TOKENS_PER_BYTE
            )
            for length in range(1, order + 1)
        ]
        vocab_size, train_tokens = blocks.census(queries[0])
        score_fn = partial(_score_block, train_tokens + vocab_size + 1, prior_strength)
        scores = materialize(
            blocks.apply(score_fn, _SCORE_SCHEMA, *map(blocks.answers, queries)),
            output_dir,
        )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


class _Tokens:
    """A block's tokens as a flat array. Each document's history starts at the previous end token."""

    def __init__(self, block: pa.Table):
        data, offsets = concat_bytes(block["data"])
        data = data + ((data - np.uint8(ord("A"))) < 26) * np.uint8(32)
        in_word = (data != ord(" ")) & ((data - np.uint8(ord("\t"))) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_offsets = np.searchsorted(starts, offsets)
        self.hashes = np.insert(
            hash_spans(data, starts, ends - starts), word_offsets, _END_TOKEN
        )
        self.per_document = np.diff(word_offsets) + 1

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the documents' n-grams for n = 1, 2, ..."""
        index_in_doc = expand_spans(np.zeros_like(self.per_document), self.per_document)
        hashes, length = self.hashes, 1
        while True:
            positions = 1 + np.flatnonzero(index_in_doc >= length - 2)
            yield positions, hashes[positions]
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + self.hashes)
            length = length + 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by document, given one value per scored token."""
        return np.add.reduceat(values, np.cumsum(self.per_document) - self.per_document)


def _count_ngrams(length: int, block: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the block's distinct n-gram hashes and their counts in its training rows."""
    tokens = _Tokens(block)
    positions, hashes = next(islice(tokens.ngrams(), length - 1, None))
    is_training = np.repeat(block["is_training"].to_numpy(), tokens.per_document)[
        positions - 1
    ]
    keys, counts = np.unique(hashes, return_counts=True)
    held_out_keys, held_out_counts = np.unique(hashes[~is_training], return_counts=True)
    counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
    return keys, [counts]


@dataclass(frozen=True)
class _Automaton:
    """Backoff automaton with n-gram histories as states and arcs keyed by ``state * n_labels + label``.

    The root has an arc for every label; arcs for unknown words loop back to the root.
    """

    n_labels: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def walk(self, labels: np.ndarray, memory: int) -> np.ndarray:
        """Consume the labels from left to right and return the weight accumulated for each.

        A state depends only on the last ``memory`` labels, so the input is split into lanes for
        vectorized traversal. Each lane's initial state is set by replaying the preceding labels.
        """
        padded = np.pad(labels, (memory, -len(labels) % LANE_TOKENS), mode="edge")
        lane_starts = np.arange(0, len(labels), LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.zeros((memory + LANE_TOKENS, len(lane_starts)))
        for step, step_weights in enumerate(weights):
            step_labels = padded[lane_starts + step]
            pending = np.arange(len(lane_starts))
            while len(pending):
                arcs = self.arcs.get_indexer(
                    states[pending] * self.n_labels + step_labels[pending]
                )
                has_arc = arcs >= 0
                matched = pending[has_arc]
                pending = pending[~has_arc]
                arcs = arcs[has_arc]
                step_weights[matched] += self.arc_weights[arcs]
                states[matched] = self.arc_targets[arcs]
                step_weights[pending] += self.failure_weights[states[pending]]
                states[pending] = self.failure_targets[states[pending]]
        return weights[memory:].T.ravel()[: len(labels)]


def _build_automaton(
    tokens: _Tokens, counts: tuple[np.ndarray, ...], unigram_total: int, strength: float
) -> tuple[_Automaton, np.ndarray]:
    """Build the part of the automaton reachable by the tokens, and encode the tokens as labels."""
    arcs = []
    failures = [(np.zeros(1), np.array([_ROOT_STATE]))]
    # Track the previous order's n-gram ID at each end position, and each n-gram's statistics.
    prev_ids = np.zeros(len(tokens.hashes), np.int64)
    state_offset = _ROOT_STATE
    prev_counts = np.zeros(1)
    prev_probs = None
    labels = None

    for length, (ngram_counts, (positions, hashes)) in enumerate(
        zip(counts, tokens.ngrams()), start=1
    ):
        ngram_ids = np.zeros_like(prev_ids)
        sample_pos = np.empty(len(ngram_counts), np.int64)
        ngram_ids[positions] = np.unique(hashes, return_inverse=True)[1]
        sample_pos[ngram_ids[positions]] = positions
        history = prev_ids[sample_pos - 1]
        suffix = prev_ids[sample_pos]
        if length == 1:
            labels = ngram_ids
            labels[0] = labels[-1]
            probs = (ngram_counts + 1) / unigram_total
        else:
            prior = strength * prev_probs[suffix]
            probs = (ngram_counts + prior) / (prev_counts[history] + strength)

        next_offset = state_offset + len(prev_counts)
        targets = state_offset + suffix
        if length < len(counts):
            failures.append((np.log10(strength / (ngram_counts + strength)), targets))
            targets = np.where(
                ngram_counts > 0,
                next_offset + np.arange(len(ngram_counts)),
                _ROOT_STATE,
            )
        if length > 1:
            # After an end token, reset the history to just that token.
            targets = np.where(labels[sample_pos] == labels[0], 1 + labels[0], targets)
        keys = (state_offset + history) * len(counts[0]) + labels[sample_pos]
        has_arc = (ngram_counts > 0) | (length == 1)
        arcs.append((keys[has_arc], np.log10(probs[has_arc]), targets[has_arc]))
        prev_ids = ngram_ids
        prev_counts = ngram_counts
        prev_probs = probs
        state_offset = next_offset

    keys, weights, targets = map(np.concatenate, zip(*arcs, strict=True))
    failure_arcs = map(np.concatenate, zip(*failures, strict=True))
    return (
        _Automaton(len(counts[0]), pd.Index(keys), weights, targets, *failure_arcs),
        labels,
    )


def _score_block(
    unigram_total: int, strength: float, block: pa.Table, *counts: np.ndarray
) -> pa.Table:
    tokens = _Tokens(block)
    automaton, labels = _build_automaton(tokens, counts, unigram_total, strength)
    unigram_counts = counts[0][labels[1:]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "is_training": block["is_training"],
            "n_tokens": tokens.per_document,
            "n_known": tokens.sums((unigram_counts > 0).astype(np.int64)),
            "base_score": tokens.sums(np.log10((unigram_counts + 1) / unigram_total)),
            "score": tokens.sums(automaton.walk(labels, memory=len(counts) - 1)[1:]),
        }
    )
