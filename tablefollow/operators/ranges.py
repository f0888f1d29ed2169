"""Range partitioning into roughly equal ranges, with boundaries from a bounded sample."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns, struct_of

# Row count up to which a single task is cheap enough, regardless of key skew.
UNSPLIT_ROWS_SETTING = "spark.tablefollow.unsplitRows"
UNSPLIT_ROWS = 65_536

ROWS_PER_RANGE = 2_000_000
RANGES_PER_TASK = 16
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 20
NARROW_COLUMNS = 50


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether the input is small enough to skip splitting, even if all rows share a key."""
    return row_count <= _get_max_unsplit_rows(spark)


def range_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of ranges to split ``row_count`` rows into.

    Uses several ranges per task to balance the load, unless that would make the ranges too small.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        shuffle_partitions, 1 + row_count // max(1, _get_max_unsplit_rows(spark))
    )
    return min(
        MAX_RANGES, max(RANGES_PER_TASK * num_tasks, row_count // ROWS_PER_RANGE)
    )


@dataclass(frozen=True)
class Cuts:
    """Range boundaries for each split group, as ascending inclusive upper bounds on ``order``.

    ``table`` is local data with at most about one value per range, so it can be broadcast, and
    range assignment stays deterministic when a task is retried after an executor is lost.
    """

    table: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    most_ranges: int

    @classmethod
    def fetch(
        cls, bounds_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Cuts | None":
        """Collect the boundaries into a local DataFrame, or return None if there are none."""
        arrow_table = bounds_df.toArrow()
        if not arrow_table.num_rows:
            return None
        local_df = bounds_df.sparkSession.createDataFrame(arrow_table, bounds_df.schema)
        max_ranges = 1 + max(len(bounds) for bounds in arrow_table["_cuts"])
        return cls(local_df, tuple(keys), tuple(order), max_ranges)

    def values(self) -> Column:
        """Return the boundary array as a scalar subquery. Requires ``keys`` to be empty."""
        return self.table.select("_cuts").scalar()

    def rows_in(self, df: DataFrame, range_no: int) -> DataFrame:
        """Filter to the rows in one range. Requires ``keys`` to be empty."""
        sort_key = F.expr(struct_of(self.order))
        bounds = self.values()
        is_outside = (sort_key <= F.get(bounds, range_no - 1)) | (
            sort_key > F.get(bounds, range_no)
        )
        return df.filter(~is_outside.eqNullSafe(True))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_range_no`` (zero-based per group) and ``_is_cut`` (whether the group is split)."""
        if self.keys:
            join_condition = F.expr(f"{struct_of(self.keys)} = _cut_group")
            with_bounds_df = df.join(F.broadcast(self.table), join_condition, "left")
        else:
            with_bounds_df = df.withColumn("_cuts", self.values())
        # Spark skips whole-stage codegen for very wide rows and would copy an array column per row.
        is_wide = not self.keys and len(df.columns) > NARROW_COLUMNS
        bounds = self.values() if is_wide else F.col("_cuts")
        sort_key = F.expr(struct_of(self.order))

        # Unroll the binary search so that it is included in whole-stage codegen.
        assigned_df = with_bounds_df.selectExpr(
            "*", "0 AS _range_no", "_cuts IS NOT NULL AS _is_cut"
        )
        for bit in reversed(range((self.most_ranges - 1).bit_length())):
            is_above_bound = (
                F.get(bounds, F.expr(f"_range_no + {2**bit - 1}")) < sort_key
            )
            step = F.when(is_above_bound, 2**bit).otherwise(0)
            assigned_df = assigned_df.withColumn("_range_no", F.col("_range_no") + step)
        return assigned_df.drop("_cuts", "_cut_group")


def sample_range_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    num_ranges: int | None = None,
    samples_per_range: int = SAMPLES_PER_RANGE,
) -> Cuts | None:
    """Estimate range boundaries for groups that hold more than ``1 / num_ranges`` of the rows.

    Returns None if no group needs splitting. ``row_count`` is the exact count or an upper bound.
    The sample is capped at about ``num_ranges * samples_per_range`` values for any input size.
    """
    spark = df.sparkSession
    num_ranges = num_ranges or range_count(spark, row_count)
    sample_size = max(1, min(row_count, num_ranges * samples_per_range))
    group_ranges_sql = (
        f"ceil(count(1) * {num_ranges} / {sample_size})" if keys else f"{num_ranges}L"
    )
    quantile_sql = "sorted[int((cut * size(sorted) - 1) div ranges)]"
    bounds_df = (
        df.select(
            *to_aliased_columns(
                _cut_group=struct_of(keys) if keys else "true", place=struct_of(order)
            )
        )
        .sample(fraction=sample_size / max(1, row_count), seed=0)
        .groupBy("_cut_group")
        .agg(
            *to_aliased_columns(
                sorted="sort_array(collect_list(place))", ranges=group_ranges_sql
            )
        )
        .filter("ranges > 1")
        .selectExpr(
            "_cut_group",
            f"transform(sequence(1, ranges - 1), cut -> {quantile_sql}) AS _cuts",
        )
    )
    return Cuts.fetch(bounds_df, keys, order)


def _get_max_unsplit_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(UNSPLIT_ROWS_SETTING, str(UNSPLIT_ROWS)))
