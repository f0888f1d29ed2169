"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re

import pytest
from xxhash import xxh64

from tablefollow.llm.components import label_components
from tablefollow.llm.jobs import simhash_groups
from tablefollow.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablefollow.sources.inputs import read_input
from tests.comparing import create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)


def plain_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[start : start + 3] for start in range(max(1, len(words) - 2))]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
        if shingle
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def compute_reference_components(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component.

    Two keys are adjacent if their fingerprints are within Hamming distance ``max_distance``.
    """
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key] = root
                diff_bits = {
                    other: (fingerprints[key] ^ value) % 2**64
                    for other, value in fingerprints.items()
                }
                stack += [
                    other
                    for other in fingerprints
                    if diff_bits[other].bit_count() <= max_distance
                ]
    return component_ids


def canonicalize_labels(labelled_df):
    rows = sorted(labelled_df.select("node", "label").collect())
    min_node_by_label = {}
    return {node: min_node_by_label.setdefault(label, node) for node, label in rows}


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    texts = (
        read_input(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts}
    component_ids = compute_reference_components(fingerprints, 3)
    expected = {
        key: (key, f"{value:016x}", component_ids[key])
        for key, value in fingerprints.items()
    }
    assert index_by_doc_id(simhash_groups(spark, sample_dir)) == expected


def test_fingerprints_match_reference_for_short_and_non_ascii_texts(spark):
    texts = ["One", "one  TWO", "a\tb\x0bc", "É é K x y", "a b a b a b"]
    rows = index_by_doc_id(find_near_duplicates(documents(spark, texts)))
    assert [rows[n]["fingerprint"] % 2**64 for n in range(5)] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(3, 256), (3, 2), (1, 3), (5, 8), (7, 2)]
)
def test_similarity_components_match_brute_force(spark, max_distance, crowd):
    rng, fingerprints = random.Random(crowd), set()
    for cluster_size in [60, *[2] * 150, *[5] * 20]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 1))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    nodes_df = create_df(spark, "node long", *zip(fingerprints))
    labelled_df = label_components(
        nodes_df, find_similarity_edges(nodes_df, max_distance, crowd)
    )
    assert canonicalize_labels(labelled_df) == compute_reference_components(
        {n: n for n in fingerprints}, max_distance
    )


def test_labels_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(199)] + [(200, n) for n in range(200, 300)]
    nodes_df = create_df(spark, "node long", *zip(range(301)))
    labelled_df = label_components(nodes_df, create_df(spark, "a long, b long", *edges))
    assert canonicalize_labels(labelled_df) == {
        n: 0 if n < 200 else n // 100 * 100 for n in range(301)
    }


def test_handles_duplicate_skew_with_salting(spark, as_if_large):
    texts = [generate_prose(n if n % 3 else 0, 30) for n in range(600)]
    grouped_df = find_near_duplicates(documents(spark, texts))
    assert "_salt" in get_physical_plan(grouped_df)
    actual = sorted(grouped_df.select("doc_id", "component_id").collect())
    assert actual == [(n, n if n % 3 else 0) for n in range(600)]


def test_handles_edge_cases_and_empty_input(spark):
    rows = find_near_duplicates(make_edge_case_documents(spark)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    duplicates = {
        (row["doc_id"], row["component_id"]) for row in rows if not row["is_first"]
    }
    assert duplicates == {(6, 1), (3, 2), (4, 2), (None, 2)}

    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    ids = [row["doc_id"] for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, -(2**63), 1, 2, 5, 7, 7, 8]
    assert drop_near_duplicates(make_empty_documents(spark)).collect() == []
