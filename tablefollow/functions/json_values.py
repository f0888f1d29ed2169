"""Strict JSON parsing without type coercion: ``"60"`` and ``2.5`` are not integers.

``from_json`` and ``get_json_object`` coerce any value to a string on request and accept single
quotes, whereas variants preserve each value's JSON type. The accessors take and return SQL
expressions, which evaluate to null when the value is missing or has a different type.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.functions.names import quote

# Generated randomly per process, so stored data cannot spoof it.
_END_SENTINEL = uuid4().hex


def with_parsed_json(rows: DataFrame, json_expr: str, name: str) -> DataFrame:
    """Parse the SQL expression ``json_expr`` into the variant column ``name``; null if malformed.

    Spark's parser stops after the first value and ignores trailing content, so the input is wrapped
    in an array and accepted only if a sentinel directly follows it. If an object has duplicate
    keys, the last value is used; this function enables that behavior for the whole session.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"""try_parse_json(concat('[', {json_expr}, ',"{_END_SENTINEL}"]'))"""
    is_fully_parsed = f"try_variant_get({name}, '$[1]', 'string') = '{_END_SENTINEL}'"
    value = f"if({is_fully_parsed}, try_variant_get({name}, '$[0]'), NULL)"
    return with_column_once(rows.withColumn(name, F.expr(wrapped)), name, value)


def with_column_once(rows: DataFrame, name: str, sql: str) -> DataFrame:
    """Add or replace an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projection's expressions into later filters, which would parse the
    same string once per condition. A generator acts as a barrier to that pushdown.
    """
    return rows.withColumn(name, F.expr(f"explode(array({sql}))"))


def select_once(rows: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns plus SQL expressions evaluated as in :func:`with_column_once`."""
    struct_fields = ", ".join(
        f"{sql} AS {quote(name)}" for name, sql in expressions.items()
    )
    return rows.selectExpr(*kept, f"inline(array(struct({struct_fields})))")


def json_field(document: str, path: str) -> str:
    """Extract the variant at a dotted path in a parsed document."""
    return f"try_variant_get({document}, '$.{path}')"


def json_type(value: str) -> str:
    """Return the value's Spark type name: ``VOID`` for a JSON null, null if it is missing."""
    return f"schema_of_variant({value})"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object. The result is never null."""
    return f"(startswith({json_type(value)}, 'OBJECT') IS TRUE)"


def as_text(value: str) -> str:
    """Extract a JSON string."""
    return _cast_if_type(value, "STRING", "string")


def as_boolean(value: str) -> str:
    """Extract a JSON boolean."""
    return _cast_if_type(value, "BOOLEAN", "boolean")


def as_int(value: str) -> str:
    """Extract a JSON integer that fits in 32 bits."""
    return _cast_if_type(value, "BIGINT", "int")


def as_long(value: str) -> str:
    """Extract a JSON integer that fits in 64 bits."""
    return _cast_if_type(value, "BIGINT", "bigint")


def as_text_list(value: str) -> str:
    """Extract a JSON array that contains only strings."""
    items = f"try_cast({value} AS array<string>)"
    # Null elements do not change the array's type, so detect them by sorting: nulls sort first.
    return f"""CASE {json_type(value)} WHEN 'ARRAY<VOID>' THEN if(size({items}) = 0, {items}, NULL)
        WHEN 'ARRAY<STRING>' THEN if(sort_array({items})[0] IS NULL, NULL, {items}) END"""


def as_fields(value: str) -> str:
    """Extract a JSON object as a map from field name to variant."""
    return f"try_cast({value} AS map<string, variant>)"


def as_time(value: str, separators: str = "T") -> str:
    """Parse a JSON string as a valid ISO timestamp: up to six fractional digits, no time zone."""
    pattern = (
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
    )
    return (
        f"try_cast(regexp_extract(string({value}), r'{pattern}', 0) AS timestamp_ntz)"
    )


def _cast_if_type(value: str, variant_type: str, sql_type: str) -> str:
    return f"if({json_type(value)} = '{variant_type}', try_cast({value} AS {sql_type}), NULL)"
