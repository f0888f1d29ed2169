"""Stateless parsing and validation of raw control requests."""

from pyspark.sql import DataFrame

from tablefollow.config.rules import DEFAULTS, SETTINGS
from tablefollow.functions import json_values
from tablefollow.functions.json_values import (
    json_field,
    json_type,
    select_once,
    with_parsed_json,
)
from tablefollow.functions.names import matching_condition_names

REQUEST_COLUMNS = ("request_id", "requested_at", "request_kind", "table_name")

_JSON_PARSERS = {
    str: json_values.as_text,
    bool: json_values.as_boolean,
    int: json_values.as_int,
    list: json_values.as_text_list,
}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add a typed column per setting (null if absent) and list validation errors in ``reasons``.

    Only creates and updates can be invalid. A null setting is invalid in a create and ignored in an
    update. Table existence is not checked. Duplicate rows are preserved.
    """
    body = "if(request_kind IN ('create', 'update'), body_json, NULL)"
    columns = {"is_object": json_values.is_object("body")}
    checks = {
        "table_name": "request_kind = 'create' AND table_name IS NULL",
        "body": "request_kind IN ('create', 'update') AND NOT is_object",
    }
    for name, spec in SETTINGS.items():
        columns[name] = _JSON_PARSERS[spec.kind](json_field("body", name))
        columns[f"{name}_type"] = json_type(json_field("body", name))
        checks[name] = f"is_object AND ({_is_invalid_sql(name)})"
    raw_columns = (*REQUEST_COLUMNS, "body_json")
    parsed = select_once(
        with_parsed_json(requests, body, "body"), *raw_columns, **columns
    )
    return parsed.withColumn("reasons", matching_condition_names(checks)).selectExpr(
        *raw_columns, *SETTINGS, "reasons"
    )


def _is_invalid_sql(name: str) -> str:
    required_on_create = f"{name}_type IS NOT NULL" if name in DEFAULTS else "true"
    requires_value = (
        f"if(request_kind = 'create', {required_on_create}, {name}_type != 'VOID')"
    )
    minimum = SETTINGS[name].minimum
    below_minimum = "" if minimum is None else f" OR {name} < {minimum}"
    return f"({name} IS NULL AND {requires_value}){below_minimum}"
