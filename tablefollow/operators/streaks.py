"""Compute the current streak for each group without sorting the group."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablefollow.functions.names import to_aliased_columns, struct_of
from tablefollow.operators.skew import HotKeys


@dataclass(frozen=True)
class Streak:
    """Rows matching the SQL predicate ``counted`` since the last row matching ``reset``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    counted: str
    reset: str

    def marks(self, df: DataFrame) -> DataFrame:
        """Return the key and order columns of counted and reset rows, plus ``is_counted``."""
        is_counted = f"({self.reset}) IS NOT TRUE AS is_counted"
        relevant_df = df.filter(f"({self.counted}) OR ({self.reset})")
        return relevant_df.selectExpr(*self.keys, *self.order, is_counted)

    def open_marks(self, marks_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return each group's latest reset, if any, and the counted rows in its current streak."""
        sort_key = struct_of(self.order)
        resets_df = (
            marks_df.filter("NOT is_counted")
            .groupBy(*self.keys)
            .agg(*to_aliased_columns(last=f"max({sort_key})"))
        )
        counted_df = hot_keys.join(
            marks_df.filter("is_counted"), resets_df, self.order[-1], "left"
        )
        return (
            counted_df.filter(f"last IS NULL OR {sort_key} > last")
            .drop("last")
            .unionByName(
                resets_df.selectExpr(*self.keys, "last.*", "false AS is_counted")
            )
        )

    def lengths(self, open_marks_df: DataFrame, output_col: str) -> DataFrame:
        """Return the current streak length per group, omitting groups with no active streak."""
        return (
            open_marks_df.filter("is_counted")
            .groupBy(*self.keys)
            .agg(*to_aliased_columns(**{output_col: "count(1)"}))
        )
