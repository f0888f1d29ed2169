"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert their arguments to the session time zone, which shifts
timestamps that fall in a daylight saving time gap. Interval arithmetic avoids this.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Time = Column | str | datetime

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in all control tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_column(value: Time) -> Column:
    """Convert a column, column name or datetime (as a ``TIMESTAMP_NTZ`` literal) to a Column."""
    if isinstance(value, datetime):
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return F.col(value) if isinstance(value, str) else value


def micros_between(start: Time, end: Time) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    elapsed = time_column(end) - time_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def millis_between(start: Time, end: Time) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncated to an integer."""
    return F.call_function("div", micros_between(start, end), F.lit(1_000))


def seconds_between(start: Time, end: Time) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return F.call_function("div", micros_between(start, end), F.lit(1_000_000))


def add_seconds(timestamp: Time, seconds: Column) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_add("SECOND", seconds, time_column(timestamp))


def floor_time(timestamp: Time, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    remainder = F.pmod(micros_between(EPOCH, timestamp), F.lit(seconds * 1_000_000))
    return F.timestamp_add("MICROSECOND", -remainder, time_column(timestamp))
