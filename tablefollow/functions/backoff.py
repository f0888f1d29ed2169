"""Exponential backoff: increase the polling interval after empty polls, up to a maximum."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A one-second interval doubled this many times exceeds any signed 32-bit maximum.
_MAX_BACKOFF_STEPS = 31


@dataclass(frozen=True)
class Backoff:
    """Polling settings for a table. Intervals are in seconds; the threshold counts empty polls."""

    poll_interval: int = 30
    no_data_threshold: int = 2
    backoff_multiplier: int = 2
    max_poll_interval: int = 600

    def interval_after(self, empty_polls: int) -> int:
        """Return the seconds until the next poll. The cap does not apply below the threshold."""
        if empty_polls < self.no_data_threshold:
            return self.poll_interval
        exponent = min(empty_polls - self.no_data_threshold, _MAX_BACKOFF_STEPS)
        return min(
            self.max_poll_interval,
            self.poll_interval * self.backoff_multiplier**exponent,
        )


def interval_after(empty_polls: str) -> Column:
    """Compute :meth:`Backoff.interval_after` for rows that have the four settings as columns.

    The power is computed in floating point, which is exact below any possible maximum and
    becomes infinity instead of overflowing.
    """
    uncapped = (
        f"poll_interval * power(backoff_multiplier, {empty_polls} - no_data_threshold)"
    )
    return F.expr(
        f"if({empty_polls} < no_data_threshold, poll_interval,"
        f" CAST(least(CAST(max_poll_interval AS double), {uncapped}) AS int))"
    )
