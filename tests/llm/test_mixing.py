"""Tests that weighted fair queueing meets source targets and keeps every schedule prefix proportional."""

import pytest

from tablefollow.llm.jobs import build_standard_mix
from tablefollow.llm.mixing import measure_sizes, plan_mix
from tests.comparing import to_multiset, create_df, get_physical_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
)


@pytest.fixture
def docs(spark):
    """Create sources of 100, 1,000, 8,000 and 900 words from documents of 5 and 15 words."""
    sources = ["a"] * 10 + ["b"] * 100 + ["c"] * 800 + [None] * 90
    rows = [
        (n, "w " * (5 + 10 * (n % 2)), None, source) for n, source in enumerate(sources)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, *rows)


def test_redistributes_excess_budget_from_capped_sources(docs):
    # Weights 5, 2, 1, 5: a hits its cap first, then the null source, then b; c gets the remainder.
    targets = {"a": 300, "b": 3000, "c": 4000, None: 2700}
    rows = build_standard_mix(docs).per_document().collect()
    assert len(rows) == 1000
    assert all(
        row["taken"] in range(0, 3 * row["size"] + 1, row["size"]) for row in rows
    )
    assert 10_000 - 15 < sum(row["taken"] for row in rows) <= 10_000
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(target)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(target, abs=15)
    assert to_multiset(
        build_standard_mix(docs.repartition(7)).per_document()
    ) == to_multiset(rows)


def test_every_schedule_prefix_has_target_proportions(spark, docs):
    weights = create_df(spark, "source string, weight double", ("b", 1.0), ("c", 3.0))
    schedule = plan_mix(
        measure_sizes(docs), weights, budget_share=0.6, seed=5
    ).schedule()
    assert "SinglePartition" not in get_physical_plan(schedule)
    running_totals = {"b": 0, "c": 0}
    for row in schedule.orderBy("position").collect():
        assert row["position"] == sum(running_totals.values())
        running_totals[row["source"]] += row["size"]
        assert abs(running_totals["b"] - sum(running_totals.values()) / 4) <= 15
    assert sum(running_totals.values()) == pytest.approx(6000, abs=15)


def test_mixing_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    mix = build_standard_mix(docs)
    rows = mix.per_document().collect()
    mixed_df = mix.documents(docs)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row["copies"] == (3 if row["size"] else 0) for row in rows if row["source"]
    )
    assert (mixed_df.columns, mixed_df.count()) == (
        docs.columns,
        sum(row["copies"] for row in rows),
    )
    assert build_standard_mix(docs.filter("text IS NULL")).schedule().collect() == []
    assert (
        build_standard_mix(make_empty_documents(spark)).per_document().collect() == []
    )
