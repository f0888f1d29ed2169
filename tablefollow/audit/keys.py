"""Check a string column for collisions before using it as a destination key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import to_aliased_columns, quote, quote_all
from tablefollow.operators.collation import CASE_ACCENT_INSENSITIVE_COLLATION


def find_key_collisions(
    df: DataFrame,
    candidate_key: str,
    row_id: str,
    watermark: str,
    collation: str = CASE_ACCENT_INSENSITIVE_COLLATION,
) -> DataFrame:
    """Find groups of rows whose ``candidate_key`` values are equal under the collation.

    The surviving row is the one that a sync in position order would write last.
    """
    key_col = quote(candidate_key)
    id_col = quote(row_id)
    key_variants = (
        df.filter(f"{key_col} IS NOT NULL")
        .groupBy(F.col(key_col).alias("spelling"))
        .agg(
            *to_aliased_columns(
                rows="count(1)",
                least_id=f"min({id_col})",
                newest=f"max(struct({quote(watermark)} AS ts, {id_col} AS id))",
            )
        )
    )
    aggregations = {
        "first_id": "min(least_id)",
        f"first_{candidate_key}": "min_by(spelling, least_id)",
        "row_count": "sum(rows)",
        "spelling_count": "count(1)",
        "surviving_id": "max(newest).id",
    }
    return (
        key_variants.groupBy(F.collate("spelling", collation))
        .agg(*to_aliased_columns(**aggregations))
        .filter("row_count > 1")
        .select(quote_all(aggregations))
    )
