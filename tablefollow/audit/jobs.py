"""Built-in audit jobs for ``booth_voter``, its change feed, and the fleet."""

from pyspark.sql import DataFrame, SparkSession

from tablefollow.audit import feed, fleet, keys, replica
from tablefollow.config.rules import DEFAULTS
from tablefollow.config.settings import VERIFIED_VOTERS
from tablefollow.fleet.routing import read_fleet
from tablefollow.sources.inputs import read_input

CANDIDATE_OVERLAP_SECONDS = (60, 600, 3600, 6 * 3600, 24 * 3600, 7 * 24 * 3600)


def replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that differ between source and destination, and whether a drain would fix them."""
    return replica.diff_replica(
        *_read_source_and_dest(spark, data_dir), VERIFIED_VOTERS
    )


def replica_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between source and destination by column and mismatch type."""
    return replica.compute_column_drift(
        *_read_source_and_dest(spark, data_dir), VERIFIED_VOTERS
    )


def booth_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the destination's coverage of verified rows for each booth."""
    return replica.compute_coverage_by(
        *_read_source_and_dest(spark, data_dir), VERIFIED_VOTERS, "booth_id"
    )


def sampled_drift_estimate(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Estimate the fractions of missing and mismatched verified rows from a sample of keys."""
    return replica.estimate_drift(
        *_read_source_and_dest(spark, data_dir), VERIFIED_VOTERS, share
    )


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row-level effect of draining the backlog, without writing to the destination."""
    source, dest = _read_source_and_dest(spark, data_dir)
    return replica.preview_upsert(
        VERIFIED_VOTERS.backlog(source), dest, VERIFIED_VOTERS
    )


def late_rows_missed(
    spark: SparkSession, data_dir: str, poll_seconds: int = DEFAULTS["poll_interval"]
) -> DataFrame:
    """Find verified versions that polling misses due to late arrival or a null watermark."""
    return feed.find_missed_versions(
        _read_feed(spark, data_dir), VERIFIED_VOTERS, poll_seconds
    )


def overlap_recovery(
    spark: SparkSession, data_dir: str, poll_seconds: int = DEFAULTS["poll_interval"]
) -> DataFrame:
    """Compute the fraction of missed versions recovered by overlaps from one minute to one week."""
    missed = late_rows_missed(spark, data_dir, poll_seconds)
    return feed.compute_overlap_recovery(missed, CANDIDATE_OVERLAP_SECONDS)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose rows conflict across sources and would overwrite each other."""
    return feed.find_source_conflicts(_read_feed(spark, data_dir), VERIFIED_VOTERS)


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, poll_seconds: int = DEFAULTS["poll_interval"]
) -> DataFrame:
    """Estimate arrival delays per source, for choosing a lookback window."""
    watermark = VERIFIED_VOTERS.watermark_column
    return feed.estimate_arrival_delays(
        _read_feed(spark, data_dir), watermark, poll_seconds
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct changed ids per source, for sizing merges."""
    return feed.estimate_changed_keys(_read_feed(spark, data_dir), VERIFIED_VOTERS)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequently updated ids that account for more than the given share of the feed."""
    return feed.dominant_keys(_read_feed(spark, data_dir), "id", share)


def collated_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar entries whose slugs collide under a case- and accent-insensitive collation."""
    entries = read_input(spark, data_dir, "calendar_entries")
    return keys.find_key_collisions(entries, "slug", "id", "updated_at")


def fleet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the equal, pending, lost, drifted and unreachable rows of each enabled table."""
    return fleet.reconcile(
        read_fleet(spark, data_dir), read_input(spark, data_dir, "dest_rows")
    )


def fleet_daily_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source and destination checksums per table and day, to find days to resync."""
    dest_rows = read_input(spark, data_dir, "dest_rows")
    return fleet.daily_checksums(read_fleet(spark, data_dir), dest_rows)


def shared_destination_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations written by multiple enabled tables, and their conflicting keys."""
    return fleet.shared_destinations(read_fleet(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report configured columns missing from source rows, and source fields in no column list."""
    config = read_input(spark, data_dir, "sync_config")
    return fleet.schema_drift(read_fleet(spark, data_dir), config)


def _read_source_and_dest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = read_input(spark, data_dir, "booth_voter")
    return source, read_input(spark, data_dir, "booth_voter_dest")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "booth_voter_feed")
