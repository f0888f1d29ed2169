"""Test suffix-array deduplication against a brute-force sliding-window scan."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest

from tablefollow.llm.burrows_wheeler import compute_bounded_lcp, build_suffix_array
from tablefollow.llm.jobs import repeated_substrings
from tablefollow.llm.substring_dedup import CHUNK_BYTES, deduplicate_substrings
from tablefollow.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)


def brute_force_dedup(texts, min_bytes):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                is_removed[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(data, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    rows = index_by_doc_id(
        deduplicate_substrings(documents(spark, texts), min_bytes, **options)
    )
    actual = [
        (rows[n]["removed_spans"], rows[n]["kept_bytes"]) for n in range(len(texts))
    ]
    assert actual == list(brute_force_dedup(texts, min_bytes))


@pytest.mark.parametrize("alphabet", [1, 2, 5, 256])
def test_lcp_is_exact_up_to_threshold(alphabet):
    rng = random.Random(alphabet)
    for _ in range(60):
        text = [
            rng.randint(1, alphabet) for _ in range(rng.randint(0, 40))
        ] * rng.randint(1, 3)
        symbols, threshold = np.array([*text, 0], np.uint16), rng.randint(1, 50)
        suffix_array = build_suffix_array(symbols, threshold)
        prefixes = [
            symbols[start : start + threshold].tolist() for start in suffix_array
        ]
        assert prefixes == sorted(prefixes)
        expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
        assert compute_bounded_lcp(symbols[suffix_array - 1], threshold).tolist() == [
            0,
            *expected_lcp,
        ]


@pytest.mark.parametrize(("length", "crowd"), [(1, 32), (9, 2), (30, 1000), (100, 3)])
def test_deduplicates_copied_edited_and_periodic_texts(spark, length, crowd):
    rng = random.Random(length)
    passage = generate_prose(0, 60)
    texts = [
        generate_prose(n, 20)
        + passage[rng.randrange(99) :]
        + generate_prose(-n - 99, 9)
        for n in range(30)
    ]
    texts += [
        passage[:offset] + "é" + passage[offset + 1 :] for offset in range(0, 300, 7)
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(10)]
    texts += [
        "z" * 100,
        "y" * 101,
        "ab" * 5000,
        "w" * 99,
        "w" * 99,
        passage[:60],
        passage[60:120],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, length, crowd=crowd)


def test_removes_duplicate_spanning_chunk_boundary(spark):
    long_text = generate_prose(1, 50_000)
    assert_matches_brute_force(
        spark,
        [long_text[CHUNK_BYTES - 50 : CHUNK_BYTES + 50], long_text, long_text[-150:]],
        100,
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = index_by_doc_id(
        deduplicate_substrings(
            documents(spark, ["Ā-middle-é", "aÀ-middle-èb"]), min_bytes=10
        )
    )
    assert rows[1]["kept_bytes"] == b"a\xc3\xa8b"
    assert rows[1]["kept_text"] == "ab"


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    docs_df = read_input(spark, sample_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").orderBy("doc_id").collect())
    actual = index_by_doc_id(repeated_substrings(spark, sample_dir))
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_dedup(texts.values(), 100)
    ):
        size = len(text.encode())
        assert actual[doc_id] == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )


def test_handles_edge_cases_and_empty_input(spark):
    rows = deduplicate_substrings(make_edge_case_documents(spark)).collect()
    changed = {
        row["doc_id"]: row["kept_text"]
        for row in rows
        if row["kept_text"] != row["text"]
    }
    assert changed == {6: "", -(2**63): "x"}
    assert [row["data"] for row in rows] == ["x"] * len(EDGE_CASE_ROWS)
    assert deduplicate_substrings(make_empty_documents(spark)).collect() == []
