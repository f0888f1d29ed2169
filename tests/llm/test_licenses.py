"""Tests that diagonal voting matches full license phrases and edited notices without false positives."""

import pytest

from tablefollow.llm.license_templates import NOTICES, Template
from tablefollow.llm.licenses import find_license_spans, label_licenses
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)


def test_counts_every_phrase_occurrence(spark):
    texts = [
        "CC BY-NC cc_by_nc, and UNDER\nthe (MIT) license",
        "under the mit licenses; apache license version 20; ccbync; under the old mit license",
        "é under the mit licenseé, under the MİT license",
        "All rights reserved.",
    ]
    rows = index_by_doc_id(label_licenses(documents(spark, texts)))
    assert rows[0][1:] == (11, 3, 0, 7, ["cc-by-nc", "mit"], ["cc-by-nc", "mit"], 1.0)
    assert rows[1][2:] == rows[2][2:] == (0, None, None, [], [], 0.0)
    assert rows[3][2:] == (0, None, None, [], ["all-rights-reserved"], 1.0)


def test_span_matching_tolerates_small_insertions_and_deletions(spark):
    words = [f"w{n}" for n in range(40)]
    edited = [*words[:12], "new", "words", *words[12:25], *words[26:]]
    reordered = [
        word for start in range(36, -1, -4) for word in words[start : start + 4]
    ]
    gapped = [*words[:20], *["gap"] * 30, *words[20:]]
    texts = [
        " ".join(["before", *variant, "after"])
        for variant in (edited, reordered, gapped)
    ]
    docs = documents(spark, texts)
    templates = [Template("own", " ".join(words), 0.7)]

    spans = find_license_spans(docs, templates).select(
        "doc_id", "start_word", "end_word", "score"
    )
    assert spans.collect() == [(0, 1, 42, 39 / 40)]
    assert find_license_spans(docs, templates, max_shift=0).collect() == []


def test_each_notice_gets_expected_label(spark):
    texts = [
        f"{generate_prose(1, 30)} {notice.text.replace(' this ', ' that ', 1)}"
        for notice in NOTICES
    ]
    labeled_df = label_licenses(documents(spark, texts))
    rows = index_by_doc_id(labeled_df)
    assert [rows[n]["labels"] for n in sorted(rows)] == [
        [notice.label] for notice in NOTICES
    ]
    assert "Python" not in get_physical_plan(labeled_df) + get_physical_plan(
        find_license_spans(documents(spark, texts))
    )


def test_shared_template_prefix_does_not_duplicate_rows(spark):
    texts = ["GNU General Public License, version 3", "two words", "!?"]
    labeled_df = label_licenses(documents(spark, texts)).select(
        "doc_id", "n_words", "labels"
    )
    assert sorted(labeled_df.collect()) == [(0, 6, ["gpl-3"]), (1, 2, []), (2, 0, [])]


def test_matching_is_case_insensitive_for_ascii_only(spark):
    texts = ["KEEP THE CAFé", "keep the CAFÉ", "\N{KELVIN SIGN}eep the café"]
    spans = find_license_spans(
        documents(spark, texts), [Template("own", "keep the café")]
    )
    assert spans.select("doc_id").collect() == [(0,)]


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_spans(
            make_empty_documents(spark), [Template("mit", "MIT license")]
        )


def test_license_labeling_handles_edge_cases(spark):
    rows = label_licenses(make_edge_case_documents(spark)).collect()
    assert [row["labels"] for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    duplicates_df = documents(spark, ["cc by nc"] * 2).selectExpr(
        "bigint(NULL) AS doc_id", "text"
    )
    assert label_licenses(duplicates_df).select("n_base").collect() == [(1,), (1,)]
    assert label_licenses(make_empty_documents(spark)).collect() == []
