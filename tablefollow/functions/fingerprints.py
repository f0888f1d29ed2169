"""Hash fingerprints for wide rows, so comparisons shuffle 16 bytes instead of the full row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tablefollow.functions.names import quote


def row_fingerprint(schema: StructType, columns: Sequence[str]) -> Column:
    """Return two independent 64-bit hashes of the columns as ``struct<high, low>``.

    Values are cast to the types in ``schema`` first, so a copy with wider types has the same
    fingerprint. Spark's hash functions skip nulls, so each value is prefixed with a null flag and
    nested values are hashed as JSON. The hashes detect drift, not deliberate tampering.
    """
    hash_inputs = []
    for name in columns:
        data_type = schema[name].dataType
        if isinstance(data_type, AtomicType):
            value = f"CAST({quote(name)} AS {data_type.simpleString()})"
        else:
            value = f"to_json({quote(name)})"
        hash_inputs += [f"{quote(name)} IS NULL", value]
    hash_args = ", ".join(hash_inputs)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def set_digest(fingerprint_col: str) -> Column:
    """Aggregate row fingerprints into an order-independent, 64-character hex digest."""
    sums = [
        f"sum(CAST({fingerprint_col}.{field} AS decimal(20, 0)))"
        for field in ("high", "low")
    ]
    return F.expr(f"sha2(concat_ws(':', count(1), {', '.join(sums)}), 256)")
