"""Deduplicate and merge changed rows into a table by key. Keys must not be null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import quote, quote_all, struct_of

# Optional change log metadata columns: the write sequence number, a struct of default values for
# columns missing from an inserted row, and a flag marking the row as a delete.
WRITE_NO = "_write_no"
DEFAULTS = "_defaults"
IS_REMOVAL = "_is_removal"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row that ranks highest by the SQL expressions in ``order``.

    Nulls rank lowest. Rows are partially aggregated before the shuffle, so even a hot key
    shuffles only one row per task. ``aggregates`` are computed over all rows of each key.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = F.expr(
        f"max_by({struct_of(value_cols or key)}, struct({', '.join(order)})) AS _latest"
    )
    grouped = df.groupBy(*quote_all(key)).agg(
        latest, *(column.alias(name) for name, column in aggregates.items())
    )
    columns = [
        quote(name) if name in key else f"_latest.{quote(name)}" for name in df.columns
    ]
    return grouped.selectExpr(*columns, *aggregates)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the target after upserting ``changes``, which must have one row per key.

    Columns in ``changes`` are overwritten, even with nulls. Other target columns keep their values
    in existing rows and get ``defaults`` (or null) in new rows. If ``changes`` has only key
    columns, existing rows are therefore unchanged. Columns missing from the target are added.

    The target is joined only to the changed keys, with an anti join and a semi join. Unlike a full
    outer join, this lets Spark broadcast a small key set and avoid shuffling the target.
    ``changed_keys`` can supply those keys more cheaply; duplicates and new keys have no effect.
    """
    key = list(key)
    keys_df = (
        changes.selectExpr(*quote_all(key)) if changed_keys is None else changed_keys
    )
    target_only_cols = [name for name in target.columns if name not in changes.columns]
    new_cols = [name for name in changes.columns if name not in target.columns]
    upserts = changes
    if target_only_cols:
        existing = target.selectExpr(
            *quote_all(key + target_only_cols), "true AS _known"
        )
        upserts = changes.join(existing.join(keys_df, key, "left_semi"), key, "left")
        filled_cols = {
            name: F.when(F.col("_known"), F.col(quote(name))).otherwise(default)
            for name, default in (defaults or {}).items()
            if name in target_only_cols
        }
        cast_cols = {
            name: value.cast(target.schema[name].dataType)
            for name, value in filled_cols.items()
        }
        upserts = upserts.withColumns(cast_cols).drop("_known")
    merged = target.join(keys_df, key, "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )
    return merged.selectExpr(*quote_all(target.columns + new_cols))


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    is_deduplicated: bool = False,
) -> DataFrame:
    """Apply a change log to the target, keeping the latest row per key by ``order``.

    Unless ``order`` starts with :data:`WRITE_NO`, existing target rows are ranked too, so stale,
    late-arriving versions are ignored. An inserted row uses the defaults of its first change.
    A delete removes the existing row; any higher-ranked version is then inserted as a new row.
    """
    key, changed_keys = list(key), changes.selectExpr(*quote_all(key))
    if order[0] != WRITE_NO:
        common_cols = quote_all(
            name for name in target.columns if name in changes.columns
        )
        existing = target.selectExpr(*common_cols).join(changed_keys, key, "left_semi")
        changes = changes.unionByName(existing, allowMissingColumns=True)
    if IS_REMOVAL in changes.columns:
        remaining = target.join(changes.filter(IS_REMOVAL), key, "left_anti")
        target = remaining.selectExpr(*quote_all(target.columns))

    default_cols = (
        changes.schema[DEFAULTS].dataType.names if DEFAULTS in changes.columns else []
    )
    if default_cols and not is_deduplicated:
        latest = latest_per_key(
            changes, key, order, _first=F.min_by(DEFAULTS, WRITE_NO)
        )
        changes = latest.withColumn(DEFAULTS, F.col("_first")).drop("_first")
    elif not is_deduplicated:
        changes = latest_per_key(changes, key, order)
    if IS_REMOVAL in changes.columns:
        changes = changes.filter(f"{IS_REMOVAL} IS NOT TRUE")

    defaults = {name: F.col(DEFAULTS)[name] for name in default_cols}
    merged = upsert(
        target, changes.drop(WRITE_NO, IS_REMOVAL), key, defaults, changed_keys
    )
    return merged.drop(DEFAULTS)
