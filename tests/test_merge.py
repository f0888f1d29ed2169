"""Tests for upserts, latest-per-key deduplication, and case- and accent-insensitive keys."""

from itertools import product

from pyspark.sql import functions as F

from tablefollow.operators.collation import (
    CASE_ACCENT_INSENSITIVE_COLLATION,
    upsert_collated,
    with_match_key,
)
from tablefollow.operators.merge import latest_per_key, upsert
from tablefollow.sources.inputs import read_input
from tests.comparing import to_multiset, create_df, get_physical_plan

TARGET_SCHEMA = "id string, value int, note string"


def test_upsert_overwrites_with_nulls_and_applies_defaults_only_on_insert(spark):
    target_df = create_df(
        spark, TARGET_SCHEMA, ("a", 1, "kept"), ("b", 2, None), ("c", 3, "untouched")
    )
    changes_df = create_df(
        spark, "id string, value int", ("a", None), ("b", 20), ("d", 4)
    )
    expected = [
        ("a", None, "kept"),
        ("b", 20, None),
        ("c", 3, "untouched"),
        ("d", 4, "new"),
    ]
    merged_df = upsert(target_df, changes_df, ["id"], {"note": F.lit("new")})
    assert (
        to_multiset(merged_df)
        == to_multiset(expected)
        == to_multiset(upsert(merged_df, changes_df, ["id"]))
    )


def test_key_only_upsert_leaves_existing_rows_unchanged(spark):
    keys_df = create_df(spark, "id string", ("a",), ("b",))
    merged_df = upsert(create_df(spark, TARGET_SCHEMA, ("a", 1, "x")), keys_df, ["id"])
    assert to_multiset(merged_df) == to_multiset([("a", 1, "x"), ("b", None, None)])


def test_upsert_supports_quoted_column_names_and_schema_evolution(spark):
    target_df = create_df(
        spark, "`the key` int, `a.b` int, `select` int", (1, 1, 1), (2, 2, 2)
    )
    changes_df = create_df(
        spark, "`the key` int, `a.b` int, `x``y` int", (1, 9, 8), (1, 7, 6)
    )
    merged_df = upsert(
        target_df, latest_per_key(changes_df, ["the key"], ["`a.b`"]), ["the key"]
    )
    assert merged_df.columns == ["the key", "a.b", "select", "x`y"]
    assert to_multiset(merged_df) == to_multiset([(1, 9, 1, 8), (2, 2, 2, None)])


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark, TARGET_SCHEMA, ("a", None, "undated"), ("a", 1, "old"), ("a", 2, None)
    )
    assert to_multiset(latest_per_key(df, ["id"], ["value"])) == to_multiset(
        [("a", 2, None)]
    )


def test_small_upsert_does_not_shuffle_target(spark, sample_dir):
    target_df = read_input(spark, sample_dir, "booth_voter_dest")
    merged_df = upsert(
        target_df, create_df(spark, "id string, positive int", ("a", 1)), ["id"]
    )
    assert "hashpartitioning" not in get_physical_plan(merged_df)


def test_grouping_by_match_key_equals_grouping_by_collation(spark):
    characters = [chr(code) for code in range(128)] + list(
        "ßéÉæøœ\u0301\u00ad\u3000ａ😀"
    )
    keys = (
        characters
        + ["".join(pair) for pair in product("sSaAeE -é\x01", repeat=2)]
        + [""]
    )
    (keyed_df,) = with_match_key([create_df(spark, "id string", *zip(keys))], "id")
    members = F.sort_array(F.collect_list("id")).alias("members")
    by_key, by_collation = (
        to_multiset(keyed_df.groupBy(group_key).agg(members).select("members"))
        for group_key in ("_match", F.collate("id", CASE_ACCENT_INSENSITIVE_COLLATION))
    )
    assert by_key == by_collation


def test_collated_upsert_applies_latest_change_to_all_equivalent_keys(spark):
    target_df = create_df(
        spark,
        TARGET_SCHEMA,
        ("STRASSE", 0, "x"),
        ("strassé", 0, "y"),
        ("strasse ", 0, "z"),
    )
    changes_df = create_df(
        spark, "id string, value int", ("strasse", 1), ("Straße", 2), ("Ñ", 3)
    )
    assert to_multiset(
        upsert_collated(target_df, changes_df, "id", ["value"], "spelled")
    ) == to_multiset(
        [
            ("STRASSE", 2, "x", "Straße"),
            ("strassé", 2, "y", "Straße"),
            ("strasse ", 0, "z", None),
            ("Ñ", 3, None, "Ñ"),
        ]
    )
