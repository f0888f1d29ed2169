"""Typed sync settings for a single table, validated before any data is read or written."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tablefollow.config.rules import (
    DEFAULTS,
    STORED_SETTINGS,
    SettingsError,
    valid_value_or_default,
)
from tablefollow.functions.backoff import Backoff
from tablefollow.functions.names import as_literal, quote, quote_all
from tablefollow.operators.keyset import DEFAULT_START, Position, rows_after
from tablefollow.sources.schemas import VOTER_COLUMNS


@dataclass(frozen=True)
class TableSettings:
    """Settings for syncing a source table to a destination table.

    ``filters`` are Spark SQL predicates, parsed separately and combined with AND. ``tiebreak``
    is used to deduplicate sources with duplicate keys: the row with the highest watermark is kept,
    and ties go to the highest values in these columns. ``start`` applies until a run has stored a
    position. A stored position is valid only for the ``generation`` it was stored with, which
    changes when the stored settings are recreated or their position is edited. ``defaults`` are
    SQL expressions that fill the unlisted columns of rows inserted into a Parquet destination.
    """

    table_name: str
    source_name: str
    source_table: str
    dest_table: str
    columns: tuple[str, ...]
    filters: tuple[str, ...] = ()
    key: tuple[str, ...] = (DEFAULTS["primary_key"],)
    watermark_column: str = DEFAULTS["watermark_column"]
    batch_size: int = DEFAULTS["batch_size"]
    tiebreak: tuple[str, ...] = ()
    start: Position = DEFAULT_START
    generation: str = ""
    defaults: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_stored(cls, row: Mapping) -> "TableSettings":
        """Parse a config row. Raise :class:`SettingsError` if a JSON setting is malformed."""
        start = DEFAULT_START
        if row["last_synced_at"] is not None:
            start = Position(
                row["last_synced_at"], (row["last_record_id"] or start.id,)
            )
        return cls(
            table_name=row["table_name"],
            source_name=row["source_name"],
            source_table=row["source_table"],
            dest_table=row["dest_table"],
            columns=tuple(_decode_json_setting(row, "columns")),
            filters=tuple(_decode_json_setting(row, "filters")),
            key=(row["primary_key"] or "",),
            watermark_column=row["watermark_column"] or "",
            batch_size=valid_value_or_default("batch_size", row["batch_size"]),
            start=start,
            generation=row["generation"],
            defaults=(
                _decode_json_setting(row, "defaults") if "defaults_json" in row else {}
            ),
        )

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for keyset pagination: the watermark, then the key."""
        return (self.watermark_column, *self.key)

    @property
    def value_columns(self) -> tuple[str, ...]:
        """The configured non-key columns."""
        return tuple(name for name in self.columns if name not in self.key)

    def condition(self, source_df: DataFrame) -> Column:
        """Return a predicate that is true for source rows that pass every filter."""
        return combine_filters(source_df, self.filters)

    def wanted_rows(self, source_df: DataFrame) -> DataFrame:
        """Select the configured columns of rows that have a non-null key and pass every filter.

        Invalid settings raise :class:`SettingsError` here, before any row is read.
        """
        self._check_columns(source_df)
        key_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in quote_all(self.key)
        )
        filtered_df = source_df.filter(self.condition(source_df)).filter(key_not_null)
        return filtered_df.selectExpr(*quote_all(self.columns))

    def backlog(
        self, source_df: DataFrame, position: Position | None = None
    ) -> DataFrame:
        """Return the filtered rows after ``position``, which defaults to ``start``."""
        filtered_df = self.wanted_rows(source_df)
        position = position or self.start
        self._check_position(filtered_df, position)
        return rows_after(filtered_df, self.order, position)

    def query_text(
        self, position: Position | None = None, limit: int | None = None
    ) -> str:
        """Build SQL for :meth:`wanted_rows` or, given a position, the backlog or its next page."""
        filters = filter(str.strip, self.filters)
        conditions = [f"({sql}\n)" if "--" in sql else f"({sql})" for sql in filters]
        conditions += [f"{name} IS NOT NULL" for name in quote_all(self.key)]
        if position:
            *pairs, last_pair = zip(
                quote_all(self.order), map(as_literal, position.to_text())
            )
            keyset_predicate = " > ".join(last_pair)
            for name, bound in reversed(pairs):
                keyset_predicate = (
                    f"({name} > {bound} OR {name} = {bound} AND {keyset_predicate})"
                )
            conditions.append(keyset_predicate)
        page_clause = (
            f" ORDER BY {', '.join(quote_all(self.order))} LIMIT {limit}"
            if limit
            else ""
        )
        select_list = ", ".join(quote_all(self.columns))
        table = quote(self.source_table)
        return f"SELECT {select_list} FROM {table} WHERE {' AND '.join(conditions)}{page_clause}"

    def _check_columns(self, source_df: DataFrame) -> None:
        # Without the key and watermark, the position cannot advance and the same page would repeat.
        problems = {
            "the column list lacks": [
                name for name in self.order if name not in self.columns
            ],
            "the column list repeats": [
                name for name, n in Counter(self.columns).items() if n > 1
            ],
            "the source table lacks": sorted(
                set(self.columns) - set(source_df.columns)
            ),
        }
        for problem, names in problems.items():
            if names:
                raise SettingsError(f"{problem} {', '.join(map(repr, names))}")
        watermark_type = source_df.schema[self.watermark_column].dataType
        if not isinstance(watermark_type, TimestampNTZType | TimestampType | DateType):
            raise SettingsError(
                f"the watermark {self.watermark_column!r} is no time or date"
            )

    def _check_position(self, df: DataFrame, position: Position) -> None:
        if len(position.key) != len(self.key):
            raise SettingsError(
                f"the position {position.id!r} does not fit the key {self.key}"
            )
        key_types = [df.schema[name].dataType for name in self.key]
        casts = [
            F.lit(key_value).try_cast(data_type)
            for key_value, data_type in zip(position.key, key_types, strict=True)
            if not isinstance(data_type, StringType)
        ]
        if casts and None in tuple(
            df.sparkSession.sql("VALUES 0").select(*casts).first()
        ):
            raise SettingsError(
                f"the position {position.id!r} is no value of the key {self.key}"
            )


def combine_filters(df: DataFrame, filters: Iterable[str]) -> Column:
    """Combine non-blank SQL filters with AND. Raise :class:`SettingsError` if one is invalid.

    Each filter is parsed separately, so an ``OR`` in one cannot bypass the other filters or the
    keyset predicate.
    """
    condition = F.lit(True)
    for sql in filter(str.strip, filters):
        try:
            condition &= F.expr(sql)
            df.filter(condition)
        except AnalysisException as error:
            raise SettingsError(
                f"unusable filter {sql!r}: {error.getCondition()}"
            ) from error
    return condition


def backoff_from_row(row: Mapping) -> Backoff:
    """Read the polling settings from a config row, replacing invalid values with defaults."""
    return Backoff(
        *(valid_value_or_default(f.name, row[f.name]) for f in fields(Backoff))
    )


def _decode_json_setting(row: Mapping, name: str) -> list[str] | dict[str, str]:
    setting = STORED_SETTINGS[name]
    raw_json = row[f"{name}_json"]
    try:
        value = json.loads(raw_json) if raw_json else setting.kind()
    except ValueError:
        value = None
    if not setting.accepts(value):
        expected_type = "array" if setting.kind is list else "object"
        raise SettingsError(f"{name}_json is no JSON {expected_type} of strings")
    return value


LOCAL_SOURCE = "local"

# The source databases of a production deployment; the first holds the default table.
PRODUCTION_SOURCES = ("field_app", "back_office", "call_desk", "web_portal", "archive")

# The default table synced by a new deployment: the verified rows of booth_voter.
VERIFIED_VOTERS = TableSettings(
    table_name="booth_voter",
    source_name=LOCAL_SOURCE,
    source_table="booth_voter",
    dest_table="booth_voter",
    columns=VOTER_COLUMNS,
    filters=("sir_verified = 1",),
)

# Flag columns that default to 0 in the booth_voter destination table.
VOTER_FLAGS = (
    "sir_verified",
    "form_submitted_to_blo",
    "blo_digitized",
    "is_enumiration_form_submitted",
    "positive",
)


def voter_defaults(now: datetime | None = None) -> dict[str, str]:
    """Return the voter destination's defaults. ``created_at`` is ``now``, or the write time."""
    created_at = (
        f"TIMESTAMP_NTZ '{now}'" if now else "convert_timezone('UTC', localtimestamp())"
    )
    return dict.fromkeys(VOTER_FLAGS, "0") | {"created_at": created_at}
