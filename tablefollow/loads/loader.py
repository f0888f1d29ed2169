"""Bulk loads into a single destination table. Each load is atomic and is recorded as a run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablefollow.config.settings import TableSettings
from tablefollow.functions.fingerprints import row_fingerprint
from tablefollow.functions.names import (
    to_aliased_columns,
    matching_condition_names,
    quote,
    quote_all,
)
from tablefollow.operators.keyset import Position, last_position
from tablefollow.operators.merge import latest_per_key
from tablefollow.sources.table import Table, WriteResult
from tablefollow.sync.state_log import TableJournal


class IncompleteLoadError(RuntimeError):
    """Raised when an initial load's snapshot row count does not match the source row count."""


@dataclass(frozen=True)
class ColumnLimits:
    """Length and NOT NULL constraints on a destination's columns."""

    characters: Mapping[str, int] = field(default_factory=dict)
    utf8_bytes: Mapping[str, int] = field(default_factory=dict)
    required: Sequence[str] = ()

    def broken(self) -> Column:
        """Return the sorted names of the columns in which a row violates a constraint."""
        rules = [
            *(
                (name, f"length({quote(name)}) > {n}")
                for name, n in self.characters.items()
            ),
            *(
                (name, f"octet_length({quote(name)}) > {n}")
                for name, n in self.utf8_bytes.items()
            ),
            *((name, f"{quote(name)} IS NULL") for name in self.required),
        ]
        return matching_condition_names(
            {
                name: " OR ".join(sql for column, sql in rules if column == name)
                for name, _ in rules
            }
        )


class Loader:
    """Runs bulk loads for the table configured by ``settings``."""

    def __init__(
        self, settings: TableSettings, destination: Table, journal: TableJournal
    ):
        self.settings = settings
        self.destination = destination
        self.journal = journal

    def first_load(self, snapshot_df: DataFrame, source_row_count: int) -> None:
        """Run the initial load from a source snapshot and record the position for later cycles.

        Rows with a null watermark are included, since no incremental cycle would fetch them. The
        snapshot is counted during the load, which commits only if it matches ``source_row_count``.
        """
        settings = self.settings
        observation = Observation()
        load = partial(
            self.destination.replace, measures=[last_position(settings.order)]
        )

        def validate_row_count(actual_count: int) -> None:
            if actual_count != source_row_count:
                raise IncompleteLoadError(
                    f"{actual_count} rows offered, but {source_row_count} expected"
                )

        def validate_observed_count(write_result: WriteResult) -> None:
            # Spark skips the scan, and its observation, if it can prove no row matches the filter.
            validate_row_count(
                observation.get["offered"]
                if write_result.row_count
                else snapshot_df.count()
            )

        with self.journal.recording(generation=settings.generation) as run:
            observed_df = snapshot_df.observe(
                observation, *to_aliased_columns(offered="count(1)")
            )
            try:
                write_result = load(
                    settings.wanted_rows(observed_df), check=validate_observed_count
                )
            except (Py4JJavaError, PySparkException):
                # observe() also decodes filtered-out rows; corrupt ones must not fail the load.
                validate_row_count(snapshot_df.count())
                write_result = load(settings.wanted_rows(snapshot_df))
            run.rows_synced = write_result.row_count
            run.position = Position.from_text(write_result.measures["last_position"])

    def repair(self, source_df: DataFrame, removed: Table) -> None:
        """Reconcile the table with the filtered source, archiving deleted rows in ``removed``.

        Destination-only columns keep their values. The ``outcome`` column records whether each
        row was ``inserted``, ``updated`` or ``kept``.
        """
        settings = self.settings
        key = list(self.settings.key)
        count_exprs = {
            name: f"count_if(outcome = '{name}')" for name in ("inserted", "updated")
        }
        with self.journal.recording() as run:
            filtered_df = settings.wanted_rows(source_df)
            before_df = self.destination.read().drop("outcome")
            dest_only_columns = quote_all(
                name for name in before_df.columns if name not in settings.columns
            )
            fingerprint = row_fingerprint(source_df.schema, settings.value_columns)
            stored_df = before_df.select(
                *quote_all(key), *dest_only_columns, fingerprint.alias("_stored")
            )
            outcome = (
                F.when(F.col("_stored").isNull(), "inserted")
                .when(F.col("_stored") == fingerprint, "kept")
                .otherwise("updated")
            )
            repaired_df = (
                filtered_df.join(stored_df, key, "left")
                .withColumn("outcome", outcome)
                .selectExpr(*quote_all(settings.columns), *dest_only_columns, "outcome")
            )
            archive_result = removed.upsert(
                before_df.join(filtered_df, key, "left_anti"), key
            )
            counts = self.destination.replace(
                repaired_df, to_aliased_columns(**count_exprs)
            ).measures
            run.rows_synced = sum(counts.values())
            run.details = {**counts, "removed": archive_result.row_count}

    def load_checked(
        self, feed_df: DataFrame, limits: ColumnLimits, quarantine: Table
    ) -> DataFrame:
        """Upsert the latest valid version of each key and return a verdict for every version.

        Versions that violate ``limits`` are quarantined intact and never supersede a valid one.
        """
        settings = self.settings
        key = quote_all(self.settings.key)
        checked_df = feed_df.withColumn("bad_columns", limits.broken())
        valid_df = checked_df.filter("size(bad_columns) = 0")
        order_columns = [quote(settings.watermark_column), "change_id"]
        with self.journal.recording() as run:
            invalid_df = checked_df.filter("size(bad_columns) > 0").distinct()
            quarantine_result = quarantine.upsert(invalid_df, ["change_id"])
            latest_df = latest_per_key(
                valid_df.drop("bad_columns"), settings.key, order_columns
            )
            changes_df = latest_df.selectExpr(*quote_all(settings.columns))
            run.rows_synced = self.destination.upsert(
                changes_df, settings.key
            ).row_count
            run.details = {
                "loaded": run.rows_synced,
                "quarantined": quarantine_result.row_count,
            }
        versions_df = feed_df.select("change_id", *key, order_columns[0]).distinct()
        return _build_load_verdicts(
            versions_df, quarantine_result.rows(), settings.key, order_columns
        )


def _build_load_verdicts(
    versions_df: DataFrame,
    quarantined_df: DataFrame,
    key: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    checked_df = versions_df.join(
        quarantined_df.select("change_id", "bad_columns"), "change_id", "left"
    )
    latest_df = latest_per_key(
        checked_df.filter("bad_columns IS NULL"), key, order_columns
    )
    return checked_df.join(
        latest_df.selectExpr("change_id", "true won"), "change_id", "left"
    ).selectExpr(
        "change_id",
        *quote_all(key),
        "if(bad_columns IS NULL, if(won, 'loaded', 'superseded'), 'quarantined') AS verdict",
        "coalesce(bad_columns, array()) AS bad_columns",
    )
