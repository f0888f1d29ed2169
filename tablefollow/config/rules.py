"""Supported table settings, with their types, defaults and limits."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefollow.functions.backoff import Backoff
from tablefollow.functions.names import as_literal


class SettingsError(ValueError):
    """Non-retryable error raised when a table's settings prevent it from being synced."""


@dataclass(frozen=True)
class SettingSpec:
    """Specification of one setting. A setting with no default is required when creating a table."""

    kind: type
    default: object = None
    minimum: int | None = None

    @property
    def default_sql(self) -> str:
        """The default value as a SQL literal."""
        if self.kind is list:
            return f"array({', '.join(map(as_literal, self.default))})"
        return as_literal(self.default) if self.kind is str else str(self.default)

    def accepts(self, value: object) -> bool:
        """Return whether the value has exactly the setting's type and is within its limits."""
        if type(value) is not self.kind:
            return False
        if self.kind is list:
            return all(isinstance(item, str) for item in value)
        if self.kind is dict:
            return all(isinstance(text, str) for item in value.items() for text in item)
        if self.kind is int:
            return (-(2**31) if self.minimum is None else self.minimum) <= value < 2**31
        return True


SETTINGS = {
    "source_name": SettingSpec(str),
    "source_table": SettingSpec(str),
    "dest_table": SettingSpec(str),
    "enabled": SettingSpec(bool, True),
    "poll_interval": SettingSpec(int, Backoff.poll_interval, minimum=1),
    "batch_size": SettingSpec(int, 500, minimum=1),
    "watermark_column": SettingSpec(str, "updated_at"),
    "primary_key": SettingSpec(str, "id"),
    "columns": SettingSpec(list, []),
    "filters": SettingSpec(list, []),
    "timezone_offset": SettingSpec(int, 0),
    "no_data_threshold": SettingSpec(int, Backoff.no_data_threshold, minimum=0),
    "backoff_multiplier": SettingSpec(int, Backoff.backoff_multiplier, minimum=1),
    "max_poll_interval": SettingSpec(int, Backoff.max_poll_interval, minimum=1),
}
DEFAULTS = {
    name: spec.default for name, spec in SETTINGS.items() if spec.default is not None
}

# The control store also holds column defaults, which are not part of logged control requests.
STORED_SETTINGS = SETTINGS | {"defaults": SettingSpec(dict, {})}


def validate_settings(values: Mapping[str, object], creating: bool) -> None:
    """Raise :class:`SettingsError` listing any unknown, invalid or missing settings."""
    invalid = {
        name
        for name, value in values.items()
        if name not in STORED_SETTINGS or not STORED_SETTINGS[name].accepts(value)
    }
    if creating:
        invalid |= SETTINGS.keys() - DEFAULTS.keys() - values.keys()
    if invalid:
        raise SettingsError(
            f"unknown, wrong or missing settings: {', '.join(sorted(invalid))}"
        )


def valid_value_or_default(name: str, value: int | None) -> int:
    """Return the stored value, or the setting's default if it is null or below the minimum."""
    spec = SETTINGS[name]
    return value if spec.accepts(value) else spec.default


def usable_column(name: str) -> Column:
    """Return the equivalent of :func:`valid_value_or_default` as an expression on ``name``."""
    spec = SETTINGS[name]
    return F.expr(f"if({name} >= {spec.minimum}, {name}, {spec.default}) AS {name}")
