"""Resolve sync positions from the log and detect regressions."""

from pyspark.sql import DataFrame

from tablefollow.config.stored import with_position
from tablefollow.functions.names import as_literal, to_aliased_columns
from tablefollow.logs.events import EVENT_SORT_KEY, parse_events, get_ordered_events
from tablefollow.operators.keyset import DEFAULT_START
from tablefollow.operators.ordered import last_non_null

_POSITION_COLUMNS = ("position_ts", "position_id")
_POSITION_STRUCT = "struct(position_ts, position_id)"
_HAS_POSITION = "position_ts IS NOT NULL AND position_id IS NOT NULL"


def resolve_current_positions(log_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Return each configured table's last logged position, falling back to stored, then default."""
    logged_positions_df = (
        parse_events(log_df, _POSITION_COLUMNS, ["watermark"])
        .filter(_HAS_POSITION)
        .distinct()
        .groupBy("table_name")
        .agg(
            *to_aliased_columns(
                logged=f"max_by({_POSITION_STRUCT}, {EVENT_SORT_KEY})",
                advances="count(1)",
            )
        )
    )
    logged_id_expr = f"if(logged.position_id = '', {as_literal(DEFAULT_START.id)}, logged.position_id)"
    origin_expr = "if(logged IS NOT NULL, 'log', if(last_synced_at IS NOT NULL, 'stored', 'default'))"
    return (
        with_position(config_df)
        .join(logged_positions_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "coalesce(logged.position_ts, last_ts) AS last_ts",
            f"coalesce({logged_id_expr}, last_id) AS last_id",
            f"{origin_expr} AS origin",
            "coalesce(advances, 0) AS advance_count",
        )
    )


def find_position_regressions(log_df: DataFrame) -> DataFrame:
    """Return events whose position is lower than the previous one logged for the same table."""
    return (
        get_ordered_events(log_df, _POSITION_COLUMNS, ["watermark", "sync_start"])
        .running(
            previous=last_non_null(
                f"if({_HAS_POSITION}, {_POSITION_STRUCT}, NULL)", before=True
            )
        )
        .rows.filter(f"{_HAS_POSITION} AND {_POSITION_STRUCT} < previous")
        .selectExpr(
            "line_id",
            "table_name",
            "event_name",
            "event_at",
            "previous.position_ts AS from_ts",
            "previous.position_id AS from_id",
            "position_ts AS to_ts",
            "position_id AS to_id",
        )
    )
