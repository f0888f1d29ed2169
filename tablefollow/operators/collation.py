"""Case- and accent-insensitive matching of string keys, the default in many databases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns, quote
from tablefollow.operators.merge import latest_per_key, upsert
from tablefollow.workspace import materialize

# Unicode collation at primary strength: case and accents are ignored, whitespace is not.
CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"

_IS_PRINTABLE_ASCII = "_spelling NOT RLIKE '[^ -~]'"
_COLLATED = f"_spelling COLLATE {CASE_ACCENT_INSENSITIVE_COLLATION} AS _collated"


def with_match_key(dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Add ``_match`` to each DataFrame: a plain string join key, equal iff the keys collate equal.

    Sorting by a collated column invokes the collator on every comparison, which dominates the
    cost of a merge. Printable ASCII keys can simply be lowercased. Only the remaining keys need
    the collator, which maps each to its ASCII equivalent, or else its smallest matching variant.
    """
    keyed_dfs = [df.withColumn("_spelling", F.col(quote(key))) for df in dfs]
    all_keys = keyed_dfs[0].select("_spelling")
    for df in keyed_dfs[1:]:
        all_keys = all_keys.union(df.select("_spelling"))
    non_ascii_keys = materialize(
        all_keys.filter(f"NOT {_IS_PRINTABLE_ASCII}").distinct()
    )
    if non_ascii_keys.isEmpty():
        return [df.withColumn("_match", F.lower(quote(key))) for df in dfs]

    non_ascii_keys = non_ascii_keys.selectExpr("_spelling", _COLLATED)
    ascii_keys = all_keys.filter(_IS_PRINTABLE_ASCII).selectExpr(
        "lower(_spelling) AS _spelling", _COLLATED
    )
    canonical_keys = (
        non_ascii_keys.union(
            ascii_keys.join(non_ascii_keys, "_collated", "left_semi").select(
                non_ascii_keys.columns
            )
        )
        .groupBy("_collated")
        .agg(
            *to_aliased_columns(
                _chosen=f"min_by(_spelling, struct(NOT {_IS_PRINTABLE_ASCII}, _spelling))"
            )
        )
    )
    key_mapping = materialize(
        non_ascii_keys.join(canonical_keys, "_collated").select("_spelling", "_chosen")
    )
    match_key = F.coalesce("_chosen", F.lower("_spelling"))
    return [
        df.join(key_mapping, "_spelling", "left")
        .withColumn("_match", match_key)
        .drop("_spelling", "_chosen")
        for df in keyed_dfs
    ]


def upsert_collated(
    target: DataFrame, changes: DataFrame, key: str, order: Sequence[str], spelling: str
) -> DataFrame:
    """Upsert on a case- and accent-insensitive string key.

    Changes are deduplicated to the latest per collated key by ``order``. That change updates all
    matching target rows, preserving their key values, or is inserted with its own key. The column
    named by ``spelling`` stores the change's original key.
    """
    target_keys, keyed_changes = with_match_key(
        [target.select(quote(key)), changes], key
    )
    upserts = (
        latest_per_key(keyed_changes, ["_match"], order)
        .withColumnRenamed(key, spelling)
        .join(target_keys, "_match", "left")
        .withColumn(key, F.coalesce(quote(key), quote(spelling)))
    )
    matched_keys = target_keys.join(
        keyed_changes.select("_match").distinct(), "_match"
    ).drop("_match")
    return upsert(target, upserts.drop("_match"), [key], changed_keys=matched_keys)
