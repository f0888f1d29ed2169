"""Skew-tolerant running aggregates over ordered groups that may be too large for one task.

A window function processes each group in a single task. This module finds large groups by
sampling, range-partitions them on the sort key and evaluates windows within each range. The
aggregate of a group's preceding ranges is computed separately and joined back. It has one row per
range, so it is small enough to broadcast. Small groups are not split and cost no more than a
regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import quote_all, struct_of
from tablefollow.operators.ranges import Cuts, fits_one_task, sample_range_boundaries
from tablefollow.workspace import has_shared_folder, materialize

_RANGE_COLUMNS = ("_is_cut", "_range_no")


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of the SQL expression ``value``, defined by three SQL templates.

    ``in_order`` aggregates sorted rows, ``in_any_order`` gives the same result for a whole range
    without sorting, and ``combined`` merges the results of the preceding and current ranges.
    """

    value: str
    before: bool
    in_order: str
    in_any_order: str
    combined: str


def total(expr: str, before: bool = False) -> RunningAggregate:
    """Build a running sum of an integer SQL expression; ``before`` excludes the current row."""
    sum_template = "sum({value})"
    return RunningAggregate(
        expr,
        before,
        sum_template,
        sum_template,
        "coalesce({carried}, 0) + coalesce({own}, 0)",
    )


def count_if(condition: str, before: bool = False) -> RunningAggregate:
    """Build a running count of rows that satisfy a SQL condition."""
    return total(f"if({condition}, 1, 0)", before)


def row_number() -> RunningAggregate:
    """Build a 1-based row number within each group."""
    return total("1")


def running_max(expr: str, before: bool = False) -> RunningAggregate:
    """Build a running maximum of a SQL expression."""
    return RunningAggregate(
        expr, before, "max({value})", "max({value})", "greatest({carried}, {own})"
    )


def last_non_null(expr: str, before: bool = False) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value of a SQL expression."""
    unordered_template = "max_by({value}, if(({value}) IS NULL, NULL, {order}))"
    return RunningAggregate(
        expr,
        before,
        "last({value}, true)",
        unordered_template,
        "coalesce({own}, {carried})",
    )


@dataclass(frozen=True)
class OrderedRows:
    """Grouped, ordered rows created by :func:`in_order`. Chained operations share one shuffle."""

    ranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all running aggregates added so far."""
        return self.ranged.drop(*_RANGE_COLUMNS) if self.is_split else self.ranged

    def running(self, **aggregates: RunningAggregate) -> "OrderedRows":
        """Add a column for each running aggregate."""
        partition_cols = quote_all(
            self.keys + _RANGE_COLUMNS if self.is_split else self.keys
        )
        columns = []
        for name, agg in aggregates.items():
            window_spec = _window_spec_sql(
                partition_cols, quote_all(self.order), agg.before
            )
            window_expr = f"{agg.in_order.format(value=agg.value)} OVER {window_spec}"
            prefix_expr = f"_carried.{name}" if self.is_split else "NULL"
            columns.append(
                f"{agg.combined.format(carried=prefix_expr, own=window_expr)} AS {name}"
            )
        if not self.is_split:
            return replace(self, ranged=self.ranged.selectExpr("*", *columns))
        join_condition = F.expr(
            f"{struct_of(self.keys + _RANGE_COLUMNS)} = _carried_into"
        )
        joined = self.ranged.join(
            F.broadcast(self._carried(aggregates)), join_condition, "left"
        )
        with_aggregates = joined.selectExpr(
            "* EXCEPT (_carried, _carried_into)", *columns
        )
        return replace(self, ranged=with_aggregates)

    def streak(
        self,
        name: str,
        count_condition: str,
        reset_condition: str,
        before: bool = False,
        **aggregates: RunningAggregate,
    ) -> "OrderedRows":
        """Add a count of rows matching ``count_condition`` since ``reset_condition`` last matched.

        Any additional ``aggregates`` are computed in the same pass.
        """
        with_counts = self.running(_count=count_if(count_condition), **aggregates)
        with_resets = with_counts.running(
            _mark=last_non_null(f"if({reset_condition}, _count, NULL)", before)
        )
        current_row_offset = f"if({count_condition}, 1, 0)" if before else "0"
        streak_length = F.expr(f"_count - {current_row_offset} - coalesce(_mark, 0)")
        return replace(
            self,
            ranged=with_resets.ranged.withColumn(name, streak_length).drop(
                "_count", "_mark"
            ),
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the prefix aggregate over preceding ranges for each range of a split group."""
        sort_key = struct_of(self.order)
        range_aggregates = [
            F.expr(
                f"{agg.in_any_order.format(value=agg.value, order=sort_key)} AS {name}"
            )
            for name, agg in aggregates.items()
        ]
        window_spec = _window_spec_sql(
            [*quote_all(self.keys), "_is_cut"], ["_range_no"], before=True
        )
        prefix_fields = ", ".join(
            f"{agg.in_order.format(value=name)} OVER {window_spec} AS {name}"
            for name, agg in aggregates.items()
        )
        return (
            self.ranged.filter("_is_cut")
            .groupBy(*quote_all(self.keys + _RANGE_COLUMNS))
            .agg(*range_aggregates)
            .selectExpr(
                f"{struct_of(self.keys + _RANGE_COLUMNS)} AS _carried_into",
                f"struct({prefix_fields}) AS _carried",
            )
        )


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    costly: bool = False,
) -> OrderedRows:
    """Prepare a DataFrame for running aggregates per ``keys``, or globally if ``keys`` is empty.

    ``order`` is ascending with nulls first and must be unique within each group. Null keys form
    their own group. Rows are counted unless ``row_count`` provides an estimate, such as the size
    of the source table. Groups in a small table are not split.

    Splitting scans the input several times, so a ``costly`` input is materialized first if the
    session has a shared folder. Otherwise it is recomputed, so inputs of any size work without
    extra configuration.
    """
    keys, order = tuple(keys), tuple(order)
    row_count = df.count() if row_count is None else row_count
    if keys and fits_one_task(df.sparkSession, row_count):
        return OrderedRows(df, keys, order, is_split=False)
    if costly and has_shared_folder(df.sparkSession):
        return in_order(materialize(df), keys, order)
    return order_in_ranges(df, keys, order, row_count)


def order_in_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> OrderedRows:
    """Like :func:`in_order`, but splits skewed groups regardless of table size."""
    keys, order = tuple(keys), tuple(order)
    boundaries = sample_range_boundaries(df, keys, order, row_count)
    return OrderedRows(
        boundaries.assign(df) if boundaries else df,
        keys,
        order,
        is_split=bool(boundaries),
    )


def compute_rank_boundaries(
    df: DataFrame, order: Sequence[str], row_count: int, step: int
) -> Cuts | None:
    """Compute a range boundary every ``step`` rows, or return None if all rows fit in one range.

    Unlike sampled boundaries, these are independent of the physical data layout. Rows that tie
    with a boundary fall in the lower range. One value per range is collected to the driver, so
    ``step`` must scale with the table size.
    """
    if row_count <= step:
        return None
    ranked = order_in_ranges(df, [], order, row_count).running(_rank=row_number()).rows
    boundary_rows = ranked.filter(f"_rank % {step} = 0 AND _rank < {row_count}")
    boundaries = boundary_rows.selectExpr(
        f"sort_array(collect_list({struct_of(order)})) AS _cuts"
    )
    return Cuts.fetch(boundaries, [], order)


def _window_spec_sql(
    partition_cols: list[str], order_cols: list[str], before: bool
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    frame_end = "1 PRECEDING" if before else "CURRENT ROW"
    return f"({partition_clause} ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
