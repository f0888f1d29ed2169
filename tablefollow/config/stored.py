"""Parse and validate the config table, whose rows may have been edited manually."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.config.rules import DEFAULTS, SETTINGS, usable_column
from tablefollow.functions.json_values import (
    as_text_list,
    with_column_once,
    with_parsed_json,
)
from tablefollow.functions.names import matching_condition_names
from tablefollow.functions.times import time_column
from tablefollow.operators.keyset import DEFAULT_START, Position
from tablefollow.operators.ordered import count_if, in_order, row_number

_UNLISTED_COLUMN_SQL = (
    "size(column_list) > 0 AND array_contains(column_list, {}) IS NOT TRUE"
)

# Validation rules for the output of with_parsed_lists: problem name -> SQL failure condition.
LIST_VALIDATION_RULES = {
    "unreadable_columns": "column_list IS NULL",
    "unreadable_filters": "filter_list IS NULL",
    "no_columns": "size(column_list) = 0",
    "key_not_listed": _UNLISTED_COLUMN_SQL.format("primary_key"),
    "watermark_not_listed": _UNLISTED_COLUMN_SQL.format("watermark_column"),
    "repeated_column": "size(array_distinct(column_list)) < size(column_list)",
}


def with_parsed_lists(config: DataFrame) -> DataFrame:
    """Add ``column_list`` and ``filter_list``: empty if the JSON is missing, null if malformed."""
    for json_col, list_col in (
        ("columns_json", "column_list"),
        ("filters_json", "filter_list"),
    ):
        parsed_df = with_parsed_json(
            config, f"coalesce(nullif({json_col}, ''), '[]')", list_col
        )
        config = with_column_once(parsed_df, list_col, as_text_list(list_col))
    return config


def with_position(config: DataFrame, start: Position = DEFAULT_START) -> DataFrame:
    """Add ``last_ts`` and ``last_id`` from the stored position, falling back to ``start``."""
    stored_id = F.expr("if(last_synced_at IS NULL, NULL, nullif(last_record_id, ''))")
    return config.withColumns(
        {
            "last_ts": F.coalesce("last_synced_at", time_column(start.ts)),
            "last_id": F.coalesce(stored_id, F.lit(start.id)),
        }
    )


def move_positions(config: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the config updated with each table's ``last_ts`` and ``last_id``, where given."""
    updates_df = positions.filter("last_ts IS NOT NULL").select(
        "table_name", "last_ts", "last_id"
    )
    cols = {
        "last_synced_at": F.coalesce("last_ts", "last_synced_at"),
        "last_record_id": F.coalesce("last_id", "last_record_id"),
    }
    return (
        config.join(updates_df, "table_name", "left")
        .withColumns(cols)
        .drop("last_ts", "last_id")
    )


def get_enabled_tables(config: DataFrame) -> DataFrame:
    """Return each enabled table's source, destination, position, valid batch size and interval."""
    return with_position(config.filter("enabled = 1")).select(
        "table_name",
        "source_name",
        "source_table",
        "dest_table",
        "last_ts",
        "last_id",
        usable_column("batch_size"),
        usable_column("poll_interval"),
    )


def build_listings(config: DataFrame) -> DataFrame:
    """Return the typed settings as two numbered listings: ``all`` tables and ``enabled`` tables."""
    numbered = in_order(config, [], ["table_name"]).running(
        all_no=row_number(), enabled_no=count_if("enabled = 1")
    )
    totals_df = config.selectExpr(
        "struct(count(1) AS everything, count_if(enabled = 1) AS enabled)"
    )
    unpivot_sql = (
        "stack(2, 'all', all_no, totals.everything, 'enabled', enabled_no, totals.enabled)"
        " AS (listing, list_no, total)"
    )
    return (
        with_parsed_lists(numbered.rows)
        .withColumn("totals", totals_df.scalar())
        .selectExpr("*", unpivot_sql)
        .filter("listing = 'all' OR enabled = 1")
        .selectExpr(
            "listing",
            "table_name",
            "list_no",
            "total",
            "source_name",
            "source_table",
            "dest_table",
            "coalesce(enabled != 0, false) AS enabled",
            "poll_interval",
            "batch_size",
            "watermark_column",
            "primary_key",
            "column_list",
            "filter_list",
            "timezone_offset",
            f"coalesce(no_data_threshold, {DEFAULTS['no_data_threshold']}) AS no_data_threshold",
            *(
                f"coalesce(nullif({name}, 0), {DEFAULTS[name]}) AS {name}"
                for name in ("backoff_multiplier", "max_poll_interval")
            ),
        )
    )


def find_config_problems(
    config: DataFrame, known_sources: Collection[str]
) -> DataFrame:
    """Return one row per table and problem that would fail the sync or repeat a page forever."""

    def any_below_min(*settings: str) -> str:
        return " OR ".join(f"{name} < {SETTINGS[name].minimum}" for name in settings)

    checks = {
        "unknown_source": "NOT is_known_source",
        **LIST_VALIDATION_RULES,
        "bad_poll_interval": f"poll_interval IS NULL OR {any_below_min('poll_interval')}",
        "bad_batch_size": f"batch_size IS NULL OR {any_below_min('batch_size')}",
        "bad_backoff": any_below_min(
            "no_data_threshold", "backoff_multiplier", "max_poll_interval"
        ),
    }
    return (
        with_parsed_lists(config)
        .withColumn("is_known_source", F.col("source_name").isin(*known_sources))
        .select(
            "table_name",
            F.explode(matching_condition_names(checks)).alias("problem"),
            F.expr("enabled <=> 1 AS is_enabled"),
        )
    )


def find_orphans(config: DataFrame, status: DataFrame, history: DataFrame) -> DataFrame:
    """Find table names that appear in some, but not all, of the three control tables."""
    combined_df = (
        history.select("table_name", "completed_at")
        .unionByName(config.selectExpr("table_name", "true AS in_config"), True)
        .unionByName(status.selectExpr("table_name", "true AS in_status"), True)
    )
    finding = """CASE WHEN NOT has_config THEN 'orphan' WHEN run_count = 0 THEN 'never_ran'
                      WHEN NOT has_status THEN 'no_status' END"""
    return (
        combined_df.groupBy("table_name")
        .agg(
            F.expr("count(in_config) > 0 AS has_config"),
            F.expr("count(in_status) > 0 AS has_status"),
            F.count("completed_at").alias("run_count"),
            F.max("completed_at").alias("last_run_at"),
        )
        .withColumn("finding", F.expr(finding))
        .filter("finding IS NOT NULL")
    )
