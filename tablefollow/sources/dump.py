r"""Lossless table dumps in CSV format.

Plain CSV cannot distinguish null from an empty string, and multiline values make a file
unsplittable. So, as in a database dump, null is written as ``\N``, and line breaks, NUL
characters and backslashes are backslash-escaped. Every record is then exactly one line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from tablefollow.functions.names import as_literal, quote
from tablefollow.sources.files import Folder

_ESCAPE_SEQUENCES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_ESCAPE_REPLACEMENTS = [("\\", r"\\"), *_ESCAPE_SEQUENCES.items()]

# Replace escaped backslashes with a placeholder first so they cannot start another escape sequence.
_UNESCAPE_REPLACEMENTS = [
    (r"\\", r"\/"),
    *((escaped, char) for char, escaped in _ESCAPE_SEQUENCES.items()),
    (r"\/", "\\"),
]

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_dump(df: DataFrame, folder: Folder) -> None:
    """Write a CSV dump to a new directory. Nested columns are not supported."""
    _replace_in_string_columns(df, _ESCAPE_REPLACEMENTS).write.options(
        **_CSV_OPTIONS
    ).csv(folder.path)


def read_dump(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV dump. The job fails if a header or value does not match the schema."""
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
    return _replace_in_string_columns(
        reader.csv(folder.path, schema), _UNESCAPE_REPLACEMENTS
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    select_exprs = []
    for field in df.schema:
        expr = quote(field.name)
        if isinstance(field.dataType, StringType):
            for old, new in replacements:
                expr = f"replace({expr}, {as_literal(old)}, {as_literal(new)})"
        select_exprs.append(f"{expr} AS {quote(field.name)}")
    return df.selectExpr(*select_exprs)
