"""Approximate quantiles with bounded rank error."""

from pyspark.sql import Column

from tablefollow.functions.names import to_aliased_columns


def duration_quantiles(duration_ms: str, rank_error: float) -> list[Column]:
    """Return aggregates for approximate ``p50_ms``, ``p95_ms``, ``p99_ms`` and exact ``max_ms``.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the row
    count. All three share one sketch, whose size grows logarithmically with the row count.
    """
    quantiles = f"percentile_approx({duration_ms}, array(0.5, 0.95, 0.99), {round(1 / rank_error)})"
    return to_aliased_columns(
        p50_ms=f"{quantiles}[0]",
        p95_ms=f"{quantiles}[1]",
        p99_ms=f"{quantiles}[2]",
        max_ms=f"max({duration_ms})",
    )
