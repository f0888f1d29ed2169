"""Audits of a change feed of row versions with ``change_id``, ``source_name`` and ``arrived_at``.

Rows with the same ``change_id`` are duplicates of one version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefollow.config.settings import TableSettings
from tablefollow.functions.names import (
    to_aliased_columns,
    matching_condition_names,
    quote,
    quote_all,
    struct_of,
)
from tablefollow.functions.quantiles import duration_quantiles
from tablefollow.functions.times import (
    add_seconds,
    floor_time,
    millis_between,
    seconds_between,
)
from tablefollow.operators.keyset import position_struct
from tablefollow.operators.merge import latest_per_key
from tablefollow.operators.ordered import running_max, in_order
from tablefollow.operators.skew import find_hot_keys

ARRIVAL_ORDER = ("arrived_at", "change_id")

# 2^15 registers give a standard error of 0.6%.
SKETCH_BITS = 15


def get_current_rows(feed: DataFrame, settings: TableSettings) -> DataFrame:
    """Return the latest version of each key per source, by arrival order."""
    return latest_per_key(feed, ["source_name", *settings.key], ARRIVAL_ORDER)


def find_missed_versions(
    feed: DataFrame, settings: TableSettings, poll_seconds: int
) -> DataFrame:
    """Find versions that match the filters but are never polled: null watermark or late arrival.

    A source's position at a poll is the maximum (watermark, key) pair seen by its earlier polls.
    The running maximum is computed over one row per poll; only missed versions are deduplicated.
    """
    watermark = quote(settings.watermark_column)
    poll_at = add_seconds(floor_time("arrived_at", poll_seconds), F.lit(poll_seconds))
    versions = feed.filter(settings.condition(feed)).select(
        "change_id",
        "source_name",
        *quote_all(settings.order),
        poll_at.alias("poll_at"),
        F.expr(f"if({watermark} IS NULL, NULL, {struct_of(settings.order)}) AS pair"),
    )
    poll_keys = ["source_name", "poll_at"]
    row_count = feed.count()
    polls = versions.groupBy(*poll_keys).agg(F.max("pair").alias("seen"))
    start_position = position_struct(feed, settings.order, settings.start)
    positions = (
        in_order(polls, ["source_name"], ["poll_at"], row_count, costly=True)
        .running(reached=running_max("seen", before=True))
        .rows.select(
            *poll_keys, F.greatest("reached", start_position).alias("position")
        )
    )
    return (
        find_hot_keys(versions, poll_keys, row_count)
        .join(versions, positions, "change_id")
        .filter("pair IS NULL OR pair <= position")
        .select(
            "change_id",
            "source_name",
            *quote_all(settings.key),
            "poll_at",
            F.col(f"position.{watermark}").alias("position_ts"),
            F.expr("if(pair IS NULL, 'null_watermark', 'late') AS reason"),
            seconds_between(watermark, f"position.{watermark}").alias("behind_seconds"),
        )
        .distinct()
    )


def compute_overlap_recovery(missed: DataFrame, overlaps: Sequence[int]) -> DataFrame:
    """Count, per source, the missed versions that each overlap (lookback in seconds) would recover.

    A version with a null watermark counts as missed, but no overlap recovers it.
    """
    count_structs = ", ".join(
        f"struct({seconds}L AS overlap_seconds, count_if(behind_seconds <= {seconds}) AS recovered)"
        for seconds in overlaps
    )
    return (
        missed.groupBy("source_name")
        .agg(*to_aliased_columns(missed="count(1)", counts=f"array({count_structs})"))
        .selectExpr("source_name", "inline(counts)", "missed")
        .selectExpr(
            "source_name",
            "overlap_seconds",
            "missed AS missed_versions",
            "recovered AS recovered_versions",
            "recovered / missed AS recovered_share",
        )
    )


def find_source_conflicts(feed: DataFrame, settings: TableSettings) -> DataFrame:
    """Find keys whose current rows differ between sources in columns other than the watermark.

    Each source's row is compared with the latest one. A key has at most one row per source here.
    """
    key = quote_all(settings.key)
    watermark = settings.watermark_column
    columns = [name for name in settings.value_columns if name != watermark]
    key_window = Window.partitionBy(*key).orderBy(
        F.desc(quote(watermark)), F.desc("change_id")
    )
    latest_row = F.first(F.expr(struct_of(["source_name", *columns]))).over(key_window)
    diff_conditions = {
        name: f"NOT {quote(name)} <=> newest.{quote(name)}" for name in columns
    }
    return (
        get_current_rows(feed, settings)
        .withColumn("newest", latest_row)
        .filter("source_name != newest.source_name")
        .withColumn("differing", matching_condition_names(diff_conditions))
        .groupBy(*key)
        .agg(
            *to_aliased_columns(
                source_count="count(1) + 1",
                conflicting_columns="sort_array(array_distinct(flatten(collect_set(differing))))",
                newest_source="max(newest.source_name)",
            )
        )
        .filter("size(conflicting_columns) > 0")
    )


def estimate_arrival_delays(
    feed: DataFrame, watermark: str, poll_seconds: int, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate per-source quantiles of the delay between a version's watermark and its arrival."""
    delay = F.greatest(millis_between(quote(watermark), "arrived_at"), F.lit(0))
    counts = to_aliased_columns(
        version_count="count(1)",
        over_poll_count=f"count_if(delay_ms > {poll_seconds * 1000})",
    )
    return (
        feed.filter(f"{quote(watermark)} IS NOT NULL")
        .select("change_id", "source_name", delay.alias("delay_ms"))
        .distinct()
        .groupBy("source_name")
        .agg(*counts, *duration_quantiles("delay_ms", rank_error))
    )


def estimate_changed_keys(feed: DataFrame, settings: TableSettings) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys per source.

    The daily HyperLogLog sketches are merged across days, so the feed is scanned only once.
    """
    running_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY source_name ORDER BY arrival_date)"
    )
    daily_sketch = f"hll_sketch_agg(xxhash64({struct_of(settings.key)}), {SKETCH_BITS})"
    return (
        feed.groupBy("source_name", F.expr("CAST(arrived_at AS date) AS arrival_date"))
        .agg(*to_aliased_columns(delivered_rows="count(1)", sketch=daily_sketch))
        .selectExpr(
            "source_name",
            "arrival_date",
            "delivered_rows",
            "hll_sketch_estimate(sketch) AS changed_keys",
            f"hll_sketch_estimate({running_sketch}) AS keys_so_far",
        )
    )


def dominant_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters: keys that account for more than ``share`` of all rows.

    A fixed-size frequent-items summary contains every such key, plus false positives. Only those
    candidates are counted, which avoids a shuffle over all keys.
    """
    freq_items = df.selectExpr(f"{quote(key)} AS candidate").freqItems(
        ["candidate"], share / 2
    )
    total_rows = df.count()
    return (
        df.filter(F.col(quote(key)).isin(freq_items.first()[0]))
        .groupBy(quote(key))
        .agg(
            *to_aliased_columns(estimated_rows="count(1)", total_rows=f"{total_rows}L")
        )
        .filter(F.col("estimated_rows") > share * total_rows)
    )
