"""Reconstruct the config over time by replaying change requests on top of the stored settings.

Replay looks sequential, since whether a create succeeds depends on all earlier requests. However,
a table always exists after a valid create and never exists after a delete, whether or not the
request took effect. Existence can therefore be computed as a running aggregate, as can each
setting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.config.requests import REQUEST_COLUMNS, parse_requests
from tablefollow.config.rules import DEFAULTS, SETTINGS
from tablefollow.config.stored import with_parsed_lists
from tablefollow.functions.names import to_aliased_columns
from tablefollow.operators.ordered import (
    OrderedRows,
    count_if,
    in_order,
    last_non_null,
    total,
)
from tablefollow.workspace import materialize

REQUEST_ORDER = ("requested_at", "request_id")

STATUS_CODES = {
    "created": 201,
    "updated": 200,
    "deleted": 200,
    "missing": 404,
    "conflict": 409,
    "invalid": 422,
}

_MAKES_PRESENT = """CASE WHEN request_kind = 'delete' THEN false
                         WHEN is_valid AND request_kind IN ('create', 'stored') THEN true END"""
_IS_EFFECTIVE = """(is_valid AND CASE
    WHEN request_kind IN ('create', 'stored') THEN was_present IS NOT TRUE
    WHEN request_kind IN ('update', 'delete') THEN was_present IS TRUE ELSE false END)"""


def build_request_steps(
    requests: DataFrame, settings: Sequence[str] = tuple(SETTINGS)
) -> DataFrame:
    """Parse requests into ``is_valid`` and the given settings, filling in defaults for creates."""

    def with_default(name: str) -> str:
        if name not in DEFAULTS:
            return name
        default = f"if(request_kind = 'create', {SETTINGS[name].default_sql}, NULL)"
        return f"coalesce({name}, {default}) AS {name}"

    columns = [
        *REQUEST_COLUMNS,
        "size(reasons) = 0 AS is_valid",
        *map(with_default, settings),
    ]
    return parse_requests(requests).selectExpr(*columns)


def filter_change_requests(requests: DataFrame, *extra_kinds: str) -> DataFrame:
    """Keep create, update and delete requests, plus any of the kinds in ``extra_kinds``."""
    return requests.filter(
        F.col("request_kind").isin("create", "update", "delete", *extra_kinds)
    )


def replay_requests(config: DataFrame, steps: DataFrame, row_count: int) -> OrderedRows:
    """Order each table's stored row and deduplicated steps, and add the ``was_present`` flag.

    The stored row has the kind ``stored`` and a null timestamp, so it sorts first.
    """
    exprs = {
        "request_id": "NULL",
        "requested_at": "NULL",
        "request_kind": "'stored'",
        "is_valid": "true",
        "enabled": "enabled <=> 1",
        "columns": "coalesce(column_list, array())",
        "filters": "coalesce(filter_list, array())",
    }
    if {"columns", "filters"} & set(steps.columns):
        config = with_parsed_lists(config)
    stored_df = config.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in steps.columns)
    )
    combined_df = steps.distinct().unionByName(stored_df)
    ordered = in_order(
        combined_df, ["table_name"], REQUEST_ORDER, row_count, costly=True
    )
    return ordered.running(was_present=last_non_null(_MAKES_PRESENT, before=True))


def get_final_settings(replayed: OrderedRows, settings: Sequence[str]) -> DataFrame:
    """Return each remaining table's latest settings; ``is_stored`` is false if newly created."""
    sort_key = "struct(requested_at, request_id)"
    latest = {
        name: f"max_by({name}, if({name} IS NULL, NULL, {sort_key}))"
        for name in settings
    }
    aggregates = to_aliased_columns(
        **latest,
        is_present=f"max_by(request_kind != 'delete', {sort_key})",
        is_stored="count_if(request_kind = 'create') = 0",
    )
    tables_df = (
        replayed.rows.filter(_IS_EFFECTIVE).groupBy("table_name").agg(*aggregates)
    )
    return tables_df.filter("is_present").drop("is_present")


def apply_requests(config: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the typed config after applying all requests. A delete discards the position."""
    positions_df = config.selectExpr(
        "table_name", "true AS is_stored", "last_synced_at", "last_record_id"
    )
    return (
        get_final_settings(
            _prepare_and_replay(config, requests, tuple(SETTINGS)), tuple(SETTINGS)
        )
        .join(positions_df, ["table_name", "is_stored"], "left")
        .withColumnsRenamed({"columns": "column_list", "filters": "filter_list"})
        .drop("is_stored")
    )


def evaluate_change_requests(config: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the outcome and HTTP status code of each create, update and delete request."""
    outcome = f"""CASE WHEN NOT is_valid THEN 'invalid'
                       WHEN {_IS_EFFECTIVE} THEN concat(request_kind, 'd')
                       WHEN request_kind = 'create' THEN 'conflict' ELSE 'missing' END"""
    status_cases = " ".join(
        f"WHEN '{name}' THEN {code}" for name, code in STATUS_CODES.items()
    )
    return (
        _prepare_and_replay(config, requests, ())
        .rows.filter("request_kind != 'stored'")
        .selectExpr("request_id", "table_name", "request_kind", f"{outcome} AS verdict")
        .selectExpr("*", f"CASE verdict {status_cases} END AS status_code")
    )


def resolve_lookups(
    config: DataFrame, requests: DataFrame, settings: Sequence[str]
) -> DataFrame:
    """Return whether the table existed, and its settings, as of each ``get`` request."""
    return (
        _with_effective_settings(
            _prepare_and_replay(config, requests, settings, "get"), settings
        )
        .rows.filter("request_kind = 'get'")
        .selectExpr(
            "request_id",
            "table_name",
            "was_present IS TRUE AS found",
            *(f"if(was_present, {name}_in_force, NULL) AS {name}" for name in settings),
        )
    )


def build_version_history(
    config: DataFrame, requests: DataFrame, settings: Sequence[str]
) -> DataFrame:
    """Return every version of each table's settings with its validity period (SCD Type 2)."""
    is_new_version = f"{_IS_EFFECTIVE} AND request_kind IN ('create', 'update')"
    steps_df = _with_effective_settings(
        _prepare_and_replay(config, requests, settings),
        settings,
        version_no=count_if(is_new_version),
    ).rows.filter(_IS_EFFECTIVE)
    # A step opens a version, closes one, or both. An update closes the previous version.
    bounds_sql = """stack(2, true, if(request_kind = 'delete', NULL, version_no), false,
                    CASE request_kind WHEN 'update' THEN version_no - 1
                                      WHEN 'delete' THEN version_no END) AS (opens, version)"""
    metadata = {"request_id": "request_id", "valid_from": "requested_at"}
    values = {name: f"{name}_in_force" for name in settings}
    return (
        steps_df.selectExpr("*", bounds_sql)
        .filter("version IS NOT NULL")
        .groupBy("table_name", F.col("version").alias("version_no"))
        .agg(
            *to_aliased_columns(
                **{
                    name: f"max(if(opens, {col}, NULL))"
                    for name, col in metadata.items()
                }
            ),
            *to_aliased_columns(valid_to="max(if(opens, NULL, requested_at))"),
            *to_aliased_columns(
                **{name: f"max(if(opens, {col}, NULL))" for name, col in values.items()}
            ),
        )
    )


def evaluate_cancel_requests(config: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the outcome of each ``cancel`` request and the number of tables running at the time.

    The count is a running sum of +1 for each step that starts a table and -1 for each that stops one.
    """
    running_flag = f"if({_IS_EFFECTIVE}, request_kind != 'delete' AND enabled, NULL)"
    steps = _prepare_and_replay(config, requests, ["enabled"], "cancel").running(
        was_running=last_non_null(running_flag, before=True)
    )
    events_df = steps.rows.selectExpr(
        *REQUEST_COLUMNS,
        "if(was_running, 'cancel_requested', 'not_running') AS verdict",
        f"int({running_flag}) - int(was_running IS TRUE) AS change",
    ).filter("change != 0 OR request_kind = 'cancel'")
    ordered_events = in_order(
        materialize(events_df), [], [*REQUEST_ORDER, "table_name"]
    )
    return (
        ordered_events.running(running_tables=total("change"))
        .rows.filter("request_kind = 'cancel'")
        .select("request_id", "table_name", "verdict", "running_tables")
    )


def _prepare_and_replay(
    config: DataFrame, requests: DataFrame, settings: Sequence[str], *extra_kinds: str
) -> OrderedRows:
    steps_df = build_request_steps(
        filter_change_requests(requests, *extra_kinds), settings
    )
    return replay_requests(config, steps_df, requests.count())


def _with_effective_settings(
    replayed: OrderedRows, settings: Sequence[str], **extra_aggs
) -> OrderedRows:
    aggs = {
        f"{name}_in_force": last_non_null(f"if({_IS_EFFECTIVE}, {name}, NULL)")
        for name in settings
    }
    return replayed.running(**aggs, **extra_aggs)
