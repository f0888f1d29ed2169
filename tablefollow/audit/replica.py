"""Reconcile a source table with its destination using exact, null-safe comparisons.

When column-level detail is not needed, rows are reduced to fingerprints before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefollow.config.settings import TableSettings
from tablefollow.functions.fingerprints import row_fingerprint
from tablefollow.functions.names import (
    as_literal,
    to_aliased_columns,
    matching_condition_names,
    quote,
    quote_all,
    struct_of,
)
from tablefollow.operators.keyset import is_after

_SAMPLE_BUCKETS = 1_000_000


def diff_replica(
    source: DataFrame, dest: DataFrame, settings: TableSettings
) -> DataFrame:
    """Return each mismatched key, the reason, and whether a drain from the start would fix it."""
    in_filter = settings.condition(source)
    flags = {
        "is_wanted": in_filter,
        "is_pending": is_after(source, settings.order, settings.start),
    }
    finding = """CASE
        WHEN source IS NULL THEN 'deleted_at_source'
        WHEN dest IS NULL THEN if(source.is_wanted, 'missing', NULL)
        WHEN source.is_wanted IS NOT TRUE THEN 'left_filter'
        WHEN struct(dest.changed_at) < struct(source.changed_at) THEN 'stale'
        WHEN struct(dest.changed_at) > struct(source.changed_at) THEN 'ahead'
        WHEN dest.fingerprint != source.fingerprint THEN 'silent_drift' END"""
    return (
        _select_row_digests(source, source, settings, "source", **flags)
        .join(
            _select_row_digests(dest, source, settings, "dest"),
            list(settings.key),
            "full",
        )
        .selectExpr(
            *quote_all(settings.key),
            f"{finding} AS finding",
            "source.changed_at AS source_updated_at",
            "dest.changed_at AS dest_updated_at",
            "(source.is_wanted AND source.is_pending) IS TRUE AS drain_fixes",
        )
        .filter("finding IS NOT NULL")
    )


def compute_coverage_by(
    source: DataFrame, dest: DataFrame, settings: TableSettings, by: str
) -> DataFrame:
    """Compute the destination's coverage of the filtered source rows, grouped by column ``by``.

    A destination row with no filtered source row counts as extra, under its own ``by`` value.
    """
    filtered = settings.wanted_rows(source)
    group_col = F.col(quote(by))
    is_equal = "source.fingerprint = dest.fingerprint"
    return (
        _select_row_digests(filtered, source, settings, "source", value=group_col)
        .join(
            _select_row_digests(dest, source, settings, "dest", value=group_col),
            list(settings.key),
            "full",
        )
        .groupBy(F.expr("if(source IS NULL, dest.value, source.value)").alias(by))
        .agg(
            *to_aliased_columns(
                wanted_rows="count(source)",
                missing_rows="count_if(dest IS NULL)",
                equal_rows=f"count_if({is_equal})",
                different_rows=f"count_if(NOT {is_equal})",
                extra_rows="count_if(source IS NULL)",
                coverage=f"try_divide(count_if({is_equal}), count(source))",
                oldest_unsynced_at=f"min(if({is_equal}, NULL, source.changed_at))",
            )
        )
    )


def estimate_drift(
    source: DataFrame, dest: DataFrame, settings: TableSettings, sample_fraction: float
) -> DataFrame:
    """Estimate the fractions of filtered rows that are missing or mismatched, from sampled keys.

    Sampling depends only on a hash of the key, so both sides are sampled before the join.
    """
    filtered = settings.wanted_rows(source)
    bucket = f"pmod(xxhash64({struct_of(settings.key)}), {_SAMPLE_BUCKETS})"
    in_sample = f"{bucket} < {round(sample_fraction * _SAMPLE_BUCKETS)}"
    return (
        _select_row_digests(filtered.filter(in_sample), source, settings, "source")
        .join(
            _select_row_digests(dest.filter(in_sample), source, settings, "dest"),
            list(settings.key),
            "left",
        )
        .agg(
            *to_aliased_columns(
                sampled_rows="count(1)",
                missing_share="avg(int(dest IS NULL))",
                different_share="avg(int((source.fingerprint != dest.fingerprint) IS TRUE))",
            )
        )
        .select(filtered.selectExpr("count(1)").scalar().alias("wanted_rows"), "*")
    )


def compute_column_drift(
    source: DataFrame, dest: DataFrame, settings: TableSettings
) -> DataFrame:
    """Count mismatches by type for each configured column, over rows present on both sides.

    A mismatch is silent if the watermarks are equal, since no later poll will correct it.
    """
    columns = settings.value_columns
    watermark = quote(settings.watermark_column)
    # One code per column: e = equal, s = null at source, d = null at dest, v = values differ.
    diff_codes = ", ".join(
        f"""CASE WHEN source.{name} <=> dest.{name} THEN 'e' WHEN source.{name} IS NULL THEN 's'
                 WHEN dest.{name} IS NULL THEN 'd' ELSE 'v' END"""
        for name in quote_all(columns)
    )
    is_silent = f"source.{watermark} <=> dest.{watermark}"
    pattern_counts = (
        _select_row_structs(source, settings, "source")
        .join(_select_row_structs(dest, settings, "dest"), list(settings.key))
        .groupBy(
            *to_aliased_columns(pattern=f"concat({diff_codes})", is_silent=is_silent)
        )
        .agg(*to_aliased_columns(pairs="count(1)"))
    )
    zero_row = source.sparkSession.sql(
        "SELECT '' AS pattern, false AS is_silent, 0L AS pairs"
    )
    name_literals = ", ".join(map(as_literal, columns))
    return (
        pattern_counts.union(zero_row)
        .selectExpr("*", f"posexplode(array({name_literals})) AS (place, column_name)")
        .withColumn("letter", F.expr("substr(pattern, place + 1, 1)"))
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                compared_rows="sum(pairs)",
                null_at_source="sum(if(letter = 's', pairs, 0))",
                null_at_dest="sum(if(letter = 'd', pairs, 0))",
                value_differs="sum(if(letter = 'v', pairs, 0))",
                silent_differences="sum(if(letter != 'e' AND is_silent, pairs, 0))",
            )
        )
    )


def preview_upsert(
    changes: DataFrame, dest: DataFrame, settings: TableSettings
) -> DataFrame:
    """Return the effect that upserting each change would have on the destination."""
    is_changed = {
        name: f"dest IS NOT NULL AND NOT source.{quote(name)} <=> dest.{quote(name)}"
        for name in settings.value_columns
    }
    is_nulled = {
        name: f"source.{quote(name)} IS NULL AND {sql}"
        for name, sql in is_changed.items()
    }
    effect = "if(dest IS NULL, 'insert', if(size(changed_columns) > 0, 'update', 'unchanged'))"
    watermark = quote(settings.watermark_column)
    return (
        _select_row_structs(changes, settings, "source")
        .join(_select_row_structs(dest, settings, "dest"), list(settings.key), "left")
        .withColumn("changed_columns", matching_condition_names(is_changed))
        .select(
            *quote_all(settings.key),
            F.expr(effect).alias("effect"),
            "changed_columns",
            matching_condition_names(is_nulled).alias("nulled_columns"),
            F.expr(
                f"(dest.{watermark} > source.{watermark}) IS TRUE AS overwrites_newer"
            ),
        )
    )


def _select_row_structs(
    rows: DataFrame, settings: TableSettings, side: str
) -> DataFrame:
    values = struct_of(settings.value_columns)
    return rows.selectExpr(*quote_all(settings.key), f"{values} AS {side}")


def _select_row_digests(
    rows: DataFrame,
    source: DataFrame,
    settings: TableSettings,
    side: str,
    **extra_fields: Column,
) -> DataFrame:
    digest = F.struct(
        F.col(quote(settings.watermark_column)).alias("changed_at"),
        row_fingerprint(source.schema, settings.value_columns).alias("fingerprint"),
        *(column.alias(name) for name, column in extra_fields.items()),
    )
    return rows.select(*quote_all(settings.key), digest.alias(side))
