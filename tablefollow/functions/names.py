"""Helpers for using column names and string literals in SQL expressions."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def as_literal(name: str) -> str:
    """Escape and quote a name as a SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(expr: str, names: Collection[str]) -> Column:
    """Build an ``IN`` predicate for a SQL expression. ``names`` may be empty or large."""
    return F.expr(
        f"{expr} IN ({', '.join(map(as_literal, names))})" if names else "false"
    )


def struct_of(names: Iterable[str]) -> str:
    """Build SQL for a struct of the columns. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(quote_all(names))})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, sorted by code point."""
    matches = [
        f"if({conditions[name]}, {as_literal(name)}, NULL)"
        for name in sorted(conditions)
    ]
    return F.expr(f"array_compact(CAST(array({', '.join(matches)}) AS array<string>))")
