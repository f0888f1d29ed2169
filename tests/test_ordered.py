"""Check that running aggregates and joins stay correct when a hot key is split across tasks."""

from itertools import groupby
from random import Random

import pytest

from tablefollow.operators.ordered import (
    compute_rank_boundaries,
    running_max,
    in_order,
    last_non_null,
    row_number,
    total,
)
from tablefollow.operators.skew import find_hot_keys
from tablefollow.operators.streaks import Streak
from tests.comparing import to_multiset, create_df, get_physical_plan

SCHEMA = "grp string, second int, seq int, value int"


def generate_rows(seed: int, count: int = 900) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(90)}"]),
            rng.choice([7, 7, None, rng.randrange(20)]),
            seq,
            rng.choice([None] * 6 + [rng.randrange(-5, 50)]),
        )
        for seq in range(count)
    ]


def sort_and_group(rows: list[tuple], grouped: bool = True):
    def get_group_key(row):
        return str(row[0]) if grouped else ""

    sorted_rows = sorted(
        rows,
        key=lambda row: (get_group_key(row), -1 if row[1] is None else row[1], row[2]),
    )
    return [list(group_rows) for _, group_rows in groupby(sorted_rows, get_group_key)]


def compute_expected_running_values(rows: list[tuple], grouped: bool):
    for group_rows in sort_and_group(rows, grouped):
        values, null_streak = [], 0
        for row_num, row in enumerate(group_rows, start=1):
            prev_value = values[-1] if values else None
            prev_null_streak = null_streak
            values += [] if row[3] is None else [row[3]]
            null_streak = null_streak + 1 if row[3] is None else 0
            yield (
                *row,
                row_num,
                sum(values),
                max(values, default=None),
                prev_value,
                null_streak,
                prev_null_streak,
            )


@pytest.mark.parametrize("keys", [["grp"], []])
@pytest.mark.parametrize("count", [0, 1, 900])
def test_running_values_match_python_reference(spark, as_if_large, keys, count):
    rows = generate_rows(seed=count, count=count)
    result = (
        in_order(create_df(spark, SCHEMA, *rows), keys, ["second", "seq"])
        .running(
            n=row_number(),
            s=total("value"),
            g=running_max("value"),
            p=last_non_null("value", True),
        )
        .streak("nulls", "value IS NULL", "value IS NOT NULL")
        .streak("nulls_before", "value IS NULL", "value IS NOT NULL", before=True)
    )
    assert to_multiset(result.rows) == to_multiset(
        compute_expected_running_values(rows, bool(keys))
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and ``second`` is constant."""
    return spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id div 9) grp", "0 second", "id"
    )


def test_only_hot_key_is_split_into_small_ranges(skewed):
    ordered = in_order(skewed, ["grp"], ["second", "id"]).running(n=row_number())
    range_counts = (
        ordered.ranged.filter("_is_cut").groupBy("grp", "_range_no").count().collect()
    )
    assert {row.grp for row in range_counts} == {-1}
    assert max(row["count"] for row in range_counts) < 25_000
    assert ordered.rows.filter("grp = -1 AND n != id div 3 + 1").isEmpty()


def test_global_row_number_avoids_single_partition(skewed):
    numbered_df = in_order(skewed, [], ["second", "id"]).running(n=row_number()).rows
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert "NestedLoop" not in get_physical_plan(numbered_df)
    assert numbered_df.filter("n != id + 1").isEmpty()


def test_row_number_supports_wide_schemas(spark):
    wide_df = spark.range(500).selectExpr(
        "id", *(f"id AS copy_{i}" for i in range(110))
    )
    numbered_df = in_order(wide_df, [], ["id"]).running(n=row_number()).rows
    assert numbered_df.columns == [*wide_df.columns, "n"]
    assert numbered_df.filter("n = copy_109 + 1").count() == 500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "grp bigint, name string", (-1, "a"), (-1, "b"), (5, "c"), (-7, "d")
    )
    hot_keys = find_hot_keys(skewed, ["grp"])
    salt_counts = dict(lookup_df.selectExpr("grp", hot_keys.salts).collect())
    assert salt_counts[-1] >= 8 and salt_counts[5] == 1
    summaries = [
        to_multiset(joined_df.groupBy("name").agg({"id": "sum", "*": "count"}))
        for joined_df in (
            hot_keys.join(skewed, lookup_df, "id", how),
            skewed.join(lookup_df, "grp", how),
        )
    ]
    assert summaries[0] == summaries[1]


def test_open_streaks_can_be_extended_with_out_of_order_rows(spark, as_if_large):
    rows = generate_rows(seed=3)
    rows = [row for row in rows if row[0] is not None]
    streak = Streak(("grp",), ("second", "seq"), "value IS NULL", "value IS NOT NULL")
    early_df, late_df = (
        streak.marks(create_df(spark, SCHEMA, *rows[start::2])) for start in (0, 1)
    )
    hot_keys = find_hot_keys(early_df, ["grp"])
    extended_df = streak.open_marks(
        streak.open_marks(early_df, hot_keys).union(late_df), hot_keys
    )
    final_lengths = {
        row[0]: row[8] for row in compute_expected_running_values(rows, grouped=True)
    }
    assert dict(streak.lengths(extended_df, "n").collect()) == {
        key: length for key, length in final_lengths.items() if length
    }


def test_rank_boundaries_produce_ordered_equal_size_ranges(spark):
    rows = generate_rows(seed=0)
    order_by = ["second", "seq"]
    df = create_df(spark, SCHEMA, *rows).repartition(3)
    ranged_df = compute_rank_boundaries(df, order_by, len(rows), step=300).assign(df)
    (sorted_rows,) = sort_and_group(rows, grouped=False)
    expected = {row[2]: rank // 300 for rank, row in enumerate(sorted_rows)}
    assert dict(ranged_df.select("seq", "_range_no").collect()) == expected
    assert compute_rank_boundaries(df, order_by, len(rows), step=len(rows)) is None


def test_expensive_input_is_split_without_shared_storage(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "tablefollow.operators.ordered.has_shared_folder", lambda _: False
    )
    monkeypatch.delattr("tablefollow.operators.ordered.materialize")
    rows = generate_rows(seed=1)
    ordered = in_order(
        create_df(spark, SCHEMA, *rows), ["grp"], ["second", "seq"], costly=True
    )
    numbered_df = ordered.running(number=row_number()).rows.select("seq", "number")
    assert ordered.is_split
    assert dict(numbered_df.collect()) == {
        row[2]: row[4] for row in compute_expected_running_values(rows, grouped=True)
    }
