"""Built-in jobs for ``sync_config`` and the control requests in ``api_requests``."""

from pyspark.sql import DataFrame, SparkSession

from tablefollow.config import stored, timeline
from tablefollow.config.requests import REQUEST_COLUMNS, parse_requests
from tablefollow.config.settings import PRODUCTION_SOURCES
from tablefollow.session import run_concurrently
from tablefollow.sources.inputs import read_for_parsing, read_input
from tablefollow.sources.table import Table
from tablefollow.workspace import get_job_folder

_POLLING_SETTINGS = ("enabled", "poll_interval", "batch_size")


def config_apply_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all creates, updates and deletes, and write the resulting configuration."""
    table = Table(get_job_folder(spark, work_dir) / "configuration")
    table.replace(timeline.apply_requests(*_read_config_and_requests(spark, data_dir)))
    return table.read()


def config_request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create, update and delete as accepted, invalid, conflicting or missing."""
    return timeline.evaluate_change_requests(
        *_read_config_and_requests(spark, data_dir)
    )


def config_request_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid creates and updates to a typed table; quarantine invalid ones with reasons."""
    folder = get_job_folder(spark, work_dir)
    valid_table = Table(folder / "valid_requests")
    quarantine = Table(folder / "quarantine")
    requests = read_for_parsing(spark, data_dir, "api_requests")
    parsed = parse_requests(requests.filter("request_kind IN ('create', 'update')"))
    valid = parsed.filter("size(reasons) = 0").drop("body_json", "reasons").distinct()
    invalid = parsed.filter("size(reasons) > 0").select(
        *REQUEST_COLUMNS, "body_json", "reasons"
    )
    run_concurrently(
        spark,
        [
            lambda: valid_table.replace(valid),
            lambda: quarantine.replace(invalid.distinct()),
        ],
    )
    return quarantine.read().select(
        "request_id", "table_name", "request_kind", "reasons"
    )


def config_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup to the table's settings as of the request time."""
    config, requests = _read_config_and_requests(spark, data_dir)
    return timeline.resolve_lookups(
        config, requests, ("dest_table", *_POLLING_SETTINGS)
    )


def cancel_request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each cancel request and count the tables running at the request time."""
    return timeline.evaluate_cancel_requests(
        *_read_config_and_requests(spark, data_dir)
    )


def config_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail of the polling settings: each version with its validity period."""
    return timeline.build_version_history(
        *_read_config_and_requests(spark, data_dir), _POLLING_SETTINGS
    )


def config_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the typed settings, once for enabled tables and once for all tables."""
    return stored.build_listings(read_input(spark, data_dir, "sync_config"))


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored settings that would make a sync fail or refetch the same page indefinitely."""
    return stored.find_config_problems(
        read_input(spark, data_dir, "sync_config"), PRODUCTION_SOURCES
    )


def control_table_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status and history rows orphaned by deleted settings, and tables that never ran."""
    names = ("sync_config", "sync_status", "sync_history")
    return stored.find_orphans(*(read_input(spark, data_dir, name) for name in names))


def _read_config_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    config = read_input(spark, data_dir, "sync_config")
    return config, read_for_parsing(spark, data_dir, "api_requests")
