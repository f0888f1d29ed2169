"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import struct_of
from tablefollow.operators.ranges import SAMPLES_PER_RANGE, fits_one_task, range_count


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, as returned by :func:`find_hot_keys`.

    ``salts`` is a SQL expression for each key's number of salt buckets, or None if no key is hot.
    """

    keys: tuple[str, ...]
    salts: str | None

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join a skewed DataFrame to a lookup that has few rows per key.

        Hot keys are salted by a hash of the ``spread_by`` column, and only their lookup rows are
        replicated. Spark still broadcasts the lookup if it is small. Its built-in skew handling is
        not enough here: it skips joins that follow or feed an aggregation on the same key.
        """
        if self.salts is None:
            return df.join(lookup_df, list(self.keys), how)
        salted_df = df.withColumn(
            "_salt", F.expr(f"pmod(hash({spread_by}), {self.salts})")
        )
        replicated_df = lookup_df.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {self.salts} - 1))")
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Sample the input to find keys whose row count exceeds the target range size.

    There cannot be more hot keys than ranges, so the result collected to the driver is bounded.
    """
    row_count = df.count() if row_count is None else row_count
    if fits_one_task(df.sparkSession, row_count):
        return HotKeys(tuple(keys), None)
    num_ranges = range_count(df.sparkSession, row_count)
    key_hash_sql = f"xxhash64({struct_of(keys)})"
    hot_keys_df = (
        df.selectExpr(f"{key_hash_sql} AS key_hash")
        .sample(fraction=min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0)
        .groupBy("key_hash")
        .count()
        .filter(f"count > {SAMPLES_PER_RANGE}")
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, sample_count in hot_keys_df.collect():
        hashes_by_salt_count[
            1 << (sample_count // SAMPLES_PER_RANGE).bit_length()
        ].append(f"{key_hash}L")
    cases = [
        f"WHEN {key_hash_sql} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return HotKeys(tuple(keys), f"CASE {' '.join(cases)} ELSE 1 END" if cases else None)
