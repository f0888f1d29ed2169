"""Keyset pagination by position: the (watermark, key) of the last synced row.

The key breaks ties, so any number of rows can share a watermark. String keys compare by code point
and other keys by their native type. Rows with a null watermark are never after any position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablefollow.functions.names import quote, quote_all
from tablefollow.functions.times import EPOCH, micros_between, time_column
from tablefollow.operators.ordered import in_order, row_number
from tablefollow.operators.ranges import fits_one_task, sample_range_boundaries
from tablefollow.workspace import has_shared_folder, materialize

# orderBy().limit(n) sends n rows per partition to one task, so inputs are coalesced to fit this cap.
MAX_SINGLE_PARTITION_ROWS = 5_000_000

# Maximum number of hourly row counts collected to the driver, earliest hours first.
MAX_HOURS = 16_384
_HOUR_MICROS = 3_600_000_000


@dataclass(frozen=True)
class Position:
    """A keyset cursor: a watermark and key parts. Key parts are strings, cast when used."""

    ts: datetime
    key: tuple[str, ...]

    @classmethod
    def from_text(cls, parts: Sequence[str] | None) -> "Position | None":
        """Parse the output of :meth:`to_text` or :func:`last_position`."""
        return (
            cls(datetime.fromisoformat(parts[0]), tuple(parts[1:])) if parts else None
        )

    def to_text(self) -> list[str]:
        """Serialize as the watermark, at microsecond precision, followed by the key parts."""
        return [self.ts.isoformat(), *self.key]

    @property
    def id(self) -> str:
        """The key as a comma-separated string, for reports and logs."""
        return ",".join(self.key)


# Initial position for tables with no stored position.
DEFAULT_START = Position(datetime(2026, 7, 10), ("0",))


def position_struct(
    rows: DataFrame, order: Sequence[str], position: Position
) -> Column:
    """Return the position as a struct with the names and types of the ``order`` columns."""
    parts = _position_literals(rows, order, position)
    return F.struct(
        *(part.alias(name) for name, part in zip(order, parts, strict=True))
    )


def is_after(rows: DataFrame, order: Sequence[str], position: Position) -> Column:
    """Build a predicate for rows whose ``order`` columns (watermark, key) exceed the position.

    The comparison is expanded column by column because Parquet and JDBC sources support predicate
    pushdown for that form but not for struct comparisons.
    """
    bounds = _position_literals(rows, order, position)
    condition = F.col(quote(order[-1])) > bounds[-1]
    for name, bound in zip(reversed(order[:-1]), reversed(bounds[:-1]), strict=True):
        column = F.col(quote(name))
        condition = (column > bound) | ((column == bound) & condition)
    return condition


def rows_after(rows: DataFrame, order: Sequence[str], position: Position) -> DataFrame:
    """Return the rows strictly after the position."""
    return rows.filter(is_after(rows, order, position))


def rows_up_to(rows: DataFrame, order: Sequence[str], position: Position) -> DataFrame:
    """Return the rows at or before the position."""
    return rows.filter(~is_after(rows, order, position))


def last_position(order: Sequence[str]) -> Column:
    """Aggregate to the maximum position as a struct of strings; null if no row has a watermark."""
    watermark, *key_cols = quote_all(order)
    position_expr = f"struct(CAST({watermark} AS timestamp_ntz), {', '.join(key_cols)})"
    string_fields = ", ".join(f"part_{index}: string" for index in range(len(order)))
    return F.expr(
        f"CAST(max(if({watermark} IS NULL, NULL, {position_expr})) AS struct<{string_fields}>) AS last_position"
    )


def find_page_end(
    backlog: DataFrame, order: Sequence[str], size: int
) -> Position | None:
    """Return the end position of the backlog's first ``size`` rows, or None if it is empty.

    Only the order columns are read. The page can then be copied in parallel with a simple filter,
    and rows that tie with its last (watermark, key) pair are always included.
    """
    pairs = backlog.selectExpr(*quote_all(order))
    if fits_one_task(backlog.sparkSession, size):
        page = (
            pairs.coalesce(MAX_SINGLE_PARTITION_ROWS // size)
            .orderBy(*quote_all(order))
            .limit(size)
        )
    else:
        page = _get_page_tail(pairs, order, size)
    return Position.from_text(page.agg(last_position(order)).first()[0])


def page_ends(
    backlog: DataFrame, order: Sequence[str], size: int, most: int
) -> list[Position]:
    """Return the end positions of the backlog's first ``most`` pages, numbering rows only once."""
    pairs = backlog.selectExpr(*quote_all(order))
    row_count = pairs.count()
    if not row_count:
        return []
    last_row_no = min(row_count, most * size)
    end_positions = (
        in_order(pairs, [], order, row_count)
        .running(_row_no=row_number())
        .rows.filter(
            f"_row_no = {last_row_no} OR (_row_no < {last_row_no} AND _row_no % {size} = 0)"
        )
        .groupBy("_row_no")
        .agg(last_position(order))
    )
    return [Position.from_text(end) for _, end in sorted(end_positions.collect())]


def get_first_page(backlog: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Return the backlog's first ``size`` rows by position. The result is not sorted."""
    page_end = find_page_end(backlog, order, size)
    return rows_up_to(backlog, order, page_end) if page_end else backlog.limit(0)


def _position_literals(
    rows: DataFrame, order: Sequence[str], position: Position
) -> list[Column]:
    return [time_column(position.ts)] + [
        F.lit(part).cast(rows.schema[name].dataType)
        for name, part in zip(order[1:], position.key, strict=True)
    ]


def _get_page_tail(pairs: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Return the page's last rows, using hourly counts to narrow the search to its final hour.

    The search scans that hour's rows three times, so they are materialized if they fit in a page.
    """
    counts = pairs.groupBy(_hour_start(pairs, order[0]).alias("start")).count()
    hourly_counts = counts.orderBy("start").take(MAX_HOURS)
    remaining = size
    for start, row_count in hourly_counts:
        if remaining <= row_count:
            last_hour = _filter_by_hour(pairs, order[0], start)
            if remaining < row_count <= size and has_shared_folder(pairs.sparkSession):
                last_hour = materialize(last_hour)
            return _get_tail_by_ranges(last_hour, order, remaining, row_count)
        remaining -= row_count
    return (
        pairs
        if len(hourly_counts) < MAX_HOURS
        else _get_tail_by_ranges(pairs, order, size, pairs.count())
    )


def _hour_start(rows: DataFrame, watermark: str) -> Column:
    """Truncate the watermark to the hour in epoch microseconds, ignoring the session time zone."""
    watermark_col = F.col(quote(watermark))
    if isinstance(rows.schema[watermark].dataType, TimestampType):
        micros = F.unix_micros(watermark_col)
    else:
        micros = micros_between(EPOCH, watermark_col.cast("timestamp_ntz"))
    return micros - F.pmod(micros, F.lit(_HOUR_MICROS))


def _filter_by_hour(rows: DataFrame, watermark: str, start: int | None) -> DataFrame:
    """Filter to the given :func:`_hour_start`, using literal bounds for predicate pushdown."""
    watermark_col = F.col(quote(watermark))
    if start is None:
        return rows.filter(watermark_col.isNull())
    bounds = F.lit(start), F.lit(start + _HOUR_MICROS)
    if isinstance(rows.schema[watermark].dataType, TimestampType):
        lower, upper = map(F.timestamp_micros, bounds)
    else:
        lower, upper = (
            F.timestamp_add("MICROSECOND", bound, time_column(EPOCH))
            for bound in bounds
        )
    return rows.filter((watermark_col >= lower) & (watermark_col < upper))


def _get_tail_by_ranges(
    pairs: DataFrame, order: Sequence[str], size: int, row_count: int
) -> DataFrame:
    """Return the tail of the first ``size`` rows, sorting only the sampled range they end in."""
    boundaries = (
        sample_range_boundaries(pairs, [], order, row_count)
        if row_count > size
        else None
    )
    if boundaries is None:
        return pairs
    range_counts = boundaries.assign(pairs).groupBy("_range_no").count()
    for range_no, rows_in_range in sorted(range_counts.collect()):
        if size <= rows_in_range:
            return _get_first_rows(
                boundaries.rows_in(pairs, range_no), order, size, rows_in_range
            )
        size -= rows_in_range
    return pairs


def _get_first_rows(
    pairs: DataFrame, order: Sequence[str], size: int, row_count: int
) -> DataFrame:
    if fits_one_task(pairs.sparkSession, row_count):
        return pairs.orderBy(*quote_all(order)).limit(size)
    numbered = in_order(pairs, [], order, row_count, costly=True).running(
        _row_no=row_number()
    )
    return numbered.rows.filter(f"_row_no <= {size}")
