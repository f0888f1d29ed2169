"""Predefined load and merge jobs that write to a copy of ``booth_voter_dest``.

When rerun with the same ``work_dir``, a job merges into the rows already stored there.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefollow.audit.feed import ARRIVAL_ORDER
from tablefollow.config.settings import VERIFIED_VOTERS, voter_defaults
from tablefollow.functions.names import is_one_of, to_aliased_columns
from tablefollow.functions.times import time_column
from tablefollow.loads.consolidation import consolidate_sources
from tablefollow.loads.loader import ColumnLimits, Loader
from tablefollow.operators.collation import upsert_collated
from tablefollow.operators.keyset import get_first_page
from tablefollow.operators.merge import latest_per_key, upsert
from tablefollow.sources.files import Folder
from tablefollow.sources.inputs import get_or_create_input_copy, read_input
from tablefollow.sources.partitioned import PartitionedTable
from tablefollow.sources.schemas import VOTER_COLUMNS
from tablefollow.sources.table import Table
from tablefollow.sync.control import ControlStore
from tablefollow.workspace import get_job_folder, materialize

VERIFICATION_COLUMNS = (
    "id",
    "sir_verified",
    "sir_verified_by",
    "sir_mobile_number",
    "sir_status",
    "updated_at",
)

# Maximum lengths of the destination's text columns, and its only NOT NULL column.
VOTER_LIMITS = ColumnLimits(
    characters={
        "id": 26,
        "booth_id": 26,
        "voter_id": 26,
        "kss_id": 26,
        "sir_verified_by": 200,
        "sir_verified_role": 10,
        "sir_caste_category": 45,
        "sir_political_party_id": 45,
        "sir_caste_id": 45,
        "sir_mobile_number": 45,
        "sir_latitude": 45,
        "sir_longitude": 45,
        "sir_status": 50,
    },
    utf8_bytes={"file_path": 65_535},
    required=("created_at",),
)


def latest_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest version of each id, with its version count."""
    feed_df = _read_feed(spark, data_dir).selectExpr(
        *VOTER_COLUMNS, "change_id", "source_name"
    )
    counts_df = feed_df.groupBy("id").agg(
        *to_aliased_columns(version_count="count(DISTINCT change_id)")
    )
    return latest_per_key(feed_df, ["id"], ["updated_at", "change_id"]).join(
        counts_df, "id"
    )


def upsert_listed_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert only the verification columns, using the last change to arrive for each id."""
    feed_df = _read_feed(spark, data_dir).select(*VERIFICATION_COLUMNS, *ARRIVAL_ORDER)
    changes_df = latest_per_key(feed_df, ["id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
    merge = partial(
        upsert, changes=changes_df, key=["id"], defaults=_column_defaults(now)
    )
    return _run_bulk_merge(spark, data_dir, work_dir, merge)[1]


def insert_only_keys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Insert the feed's new ids with default values, leaving existing rows unchanged."""
    feed_ids_df = _read_feed(spark, data_dir).select("id").distinct()
    merge = partial(
        upsert, changes=feed_ids_df, key=["id"], defaults=_column_defaults(now)
    )
    before_df, after_df = _run_bulk_merge(spark, data_dir, work_dir, merge)
    return after_df.join(
        before_df.selectExpr("id", "true AS was_known"), "id", "left"
    ).selectExpr(
        "id",
        "booth_id",
        "sir_verified",
        "updated_at",
        "review_note",
        "was_known IS NULL AS is_new",
    )


def collated_key_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert recent verified rows, matching ids case- and accent-insensitively."""
    verified_df = VERIFIED_VOTERS.wanted_rows(_read_source(spark, data_dir))
    recent_df = verified_df.filter(
        F.col("updated_at") > time_column(VERIFIED_VOTERS.start.ts)
    )

    def merge(dest_df: DataFrame) -> DataFrame:
        target_df = dest_df.drop("source_id")
        return upsert_collated(
            target_df, recent_df, "id", ["updated_at", "id"], spelling="source_id"
        )

    return _run_bulk_merge(spark, data_dir, work_dir, merge)[1].select(
        "id",
        "source_id",
        "booth_id",
        "sir_verified",
        "sir_status",
        "updated_at",
        "review_note",
    )


def partitioned_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert one page into a table partitioned by creation date and return per-partition stats."""
    settings = VERIFIED_VOTERS
    created_date_expr = "CAST(created_at AS date) AS created_date"
    table = PartitionedTable(
        get_job_folder(spark, work_dir) / "booth_voter", "created_date"
    )
    if not table.exists():
        table.replace(_read_dest(spark, data_dir).selectExpr("*", created_date_expr))
    before_df = table.read()
    backlog_df = settings.backlog(_read_source(spark, data_dir)).selectExpr(
        "*", created_date_expr
    )
    page_df = materialize(
        get_first_page(backlog_df, settings.order, settings.batch_size)
    )
    affected_partitions = table.upsert(page_df, settings.key)

    def tag_with_role(df: DataFrame, role: str) -> DataFrame:
        return df.selectExpr("created_date", "updated_at", f"'{role}' AS role")

    return (
        tag_with_role(before_df, "before")
        .union(tag_with_role(table.read(), "after"))
        .union(tag_with_role(page_df, "written"))
        .groupBy("created_date")
        .agg(
            *to_aliased_columns(
                rows_before="count_if(role = 'before')",
                rows_after="count_if(role = 'after')",
                rows_written="count_if(role = 'written')",
            ),
            is_one_of(
                "string(created_date)", [str(day) for day in affected_partitions]
            ).alias("is_touched"),
            *to_aliased_columns(
                newest_updated_at="max(if(role = 'after', updated_at, NULL))"
            ),
        )
    )


def validated_feed_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine versions that violate a column limit, load the rest, and return their verdicts."""
    folder = get_job_folder(spark, work_dir)
    quarantine = Table(folder / "quarantine")
    return _create_loader(data_dir, folder).load_checked(
        _read_feed(spark, data_dir), VOTER_LIMITS, quarantine
    )


def replica_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the destination with the verified source rows, including deletes."""
    folder = get_job_folder(spark, work_dir)
    loader = _create_loader(data_dir, folder)
    loader.repair(_read_source(spark, data_dir), removed=Table(folder / "removed"))
    return loader.destination.read()


def sync_many_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consolidate the feed's sources into one destination, each from its own sync position."""
    folder = get_job_folder(spark, work_dir)
    lineage_columns = ("written_by string", "writer_count bigint")
    destination = get_or_create_input_copy(
        data_dir, "booth_voter_dest", folder / "booth_voter", *lineage_columns
    )
    consolidate_sources(
        _read_feed(spark, data_dir),
        VERIFIED_VOTERS,
        destination,
        Table(folder / "runs"),
    )
    return destination.read().fillna({"writer_count": 0})


def _column_defaults(now: datetime | None) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in voter_defaults(now).items()}


def _run_bulk_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    merge: Callable[..., DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the destination before and after ``merge``. The first run seeds it from the input."""
    table = Table(get_job_folder(spark, work_dir) / "booth_voter")
    version = table.version()
    if version.number:
        before_df = table.read(version)
        table.rewrite(merge, version=version)
    else:
        before_df = _read_dest(spark, data_dir)
        table.replace(merge(before_df))
    return before_df, table.read()


def _create_loader(data_dir: str, folder: Folder) -> Loader:
    destination = get_or_create_input_copy(
        data_dir, "booth_voter_dest", folder / "booth_voter"
    )
    control_store = ControlStore(folder / "control").create_tables()
    return Loader(
        VERIFIED_VOTERS, destination, control_store.journal(VERIFIED_VOTERS.table_name)
    )


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "booth_voter")


def _read_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "booth_voter_dest")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "booth_voter_feed")
