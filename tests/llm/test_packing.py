"""Tests that sequence packing minimizes its cost function and preserves all tokens in order."""

import os
import random
from collections import defaultdict
from itertools import groupby, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablefollow.llm import packing
from tablefollow.llm.jobs import packed_sequences
from tablefollow.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tablefollow.llm.tokenizing import Encoder, default_tokenizer_file, load_vocabulary
from tablefollow.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)


def encode_texts(texts, tokenizer_file=None):
    tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_and_validate_sequences(segments_df, window):
    """Group segments by sequence and assert that each sequence is contiguous and fits the window."""
    rows = segments_df.orderBy("sequence_id", "offset").collect()
    sequences = [
        list(sequence) for _, sequence in groupby(rows, lambda row: row["sequence_id"])
    ]
    for sequence in sequences:
        ends = np.cumsum([row["length"] for row in sequence]).tolist()
        assert [row["offset"] for row in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window
    return sequences


def test_monotonic_queue_finds_minimum_cost_cuts():
    rng, window = random.Random(0), 10
    for _ in range(300):
        positions = np.cumsum(
            [0, *rng.choices(range(1, 11), k=rng.randint(1, 25))]
        ).tolist()
        penalty = {position: rng.choice([0, 2, 15]) for position in positions}
        min_cost = {0: 0}
        for end in positions[1:]:
            starts = [start for start in min_cost if end - start <= window]
            min_cost[end] = penalty[end] + min(
                min_cost[s] + window - (end - s) for s in starts
            )

        windows = list(
            pairwise(find_optimal_cuts(positions, list(penalty.values()), window))
        )
        assert all(end - start <= window for start, end in windows)
        cost = sum(window - (end - start) + penalty[end] for start, end in windows)
        assert cost == min_cost[positions[-1]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    fragments = [
        *"aZé語😀1٣.!'_ \t\n\r\x00\x1c\x85 ́ ",
        "'s",
        "'LL",
        "  ",
        "the",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts += [
        f"a{chr(codepoint)}'s 1{chr(codepoint)}'s"
        for codepoint in range(0xE000, 0x32000, 37)
    ]
    texts += ["", "a <|endoftext|> b", "x" * 20_000, "\x0b \x85" * 400_000]
    actual = Encoder(*load_vocabulary(path)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == encode_texts(texts, path)


def test_preserves_order_across_ranges_and_runs_and_splits_at_sentence_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_RANGE", 40)
    monkeypatch.setattr(packing, "RUN_TOKENS", 2000)
    texts = [generate_prose(n, 1 + 7 * n % 200) for n in range(150)]
    sequences = group_and_validate_sequences(
        pack_documents(documents(spark, texts), PackingConfig(128)), 128
    )
    packed = [
        np.frombuffer(b"".join(row["token_ids"] for row in sequence), "<u4")
        for sequence in sequences
    ]
    assert np.concatenate(packed).tolist() == [
        n for ids in encode_texts(texts) for n in [*ids, 0]
    ]
    assert {ids[-1] for ids in packed} <= {0, *encode_texts([".\n"])[0]}


def test_segments_are_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_RANGE", 70)
    docs = documents(spark, [generate_prose(n % 250, 1 + n % 50) for n in range(300)])
    docs = docs.union(docs.filter("doc_id % 7 = 0"))
    segments = sorted(pack_documents(docs).collect())
    assert sorted(pack_documents(docs.repartition(5, "text")).collect()) == segments
    assert len({row["row_id"] for row in segments}) == docs.count()


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    texts = ["a b c d e f", "g h i"]
    config = PackingConfig(window=8, end_id=50256)
    sequences = assemble_sequences(
        pack_documents(documents(spark, texts), config), config
    ).collect()
    actual = [
        (lengths, np.frombuffer(ids, "<u4").tolist())
        for _, lengths, ids in sorted(sequences)
    ]
    first_ids, second_ids = encode_texts(texts)
    assert actual == [([7], [*first_ids, 50256, 50256]), ([4], [*second_ids, 50256])]


def test_packing_job_on_sample_data(spark, sample_dir):
    texts = dict(
        read_input(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: [*ids, 0] for doc_id, ids in zip(texts, encode_texts(texts.values()))
    }
    sequences = group_and_validate_sequences(packed_sequences(spark, sample_dir), 1024)
    doc_offsets = defaultdict(int)
    for row in (row for sequence in sequences for row in sequence):
        ids, start = expected[row["doc_id"]], doc_offsets[row["doc_id"]]
        checksum = crc32(np.array(ids[start : start + row["length"]], "<u4"))
        assert (row["start"], row["doc_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            checksum,
        )
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert sum(doc_offsets.values()) > 0.97 * 1024 * len(sequences)


def test_packing_handles_edge_cases(spark):
    sequences = group_and_validate_sequences(
        pack_documents(make_edge_case_documents(spark)), 1024
    )
    segments = [row for sequence in sequences for row in sequence]
    expected_token_counts = sorted(
        len(ids) + 1 for ids in encode_texts([row[1] for row in EDGE_CASE_ROWS])
    )
    assert (
        sorted(row["doc_tokens"] for row in segments if row["start"] == 0)
        == expected_token_counts
    )
    assert sum(row["length"] for row in segments) == sum(expected_token_counts)
    assert pack_documents(make_empty_documents(spark)).collect() == []
