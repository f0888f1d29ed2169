"""A self-contained deployment in one folder that syncs from a folder of Parquet tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablefollow.config.settings import LOCAL_SOURCE, TableSettings
from tablefollow.functions.fingerprints import row_fingerprint
from tablefollow.functions.names import to_aliased_columns, quote_all
from tablefollow.sources.connections import Connections, Warehouse
from tablefollow.sources.files import Folder
from tablefollow.sources.inputs import get_or_create_input_copy, input_location
from tablefollow.sources.records import records_to_df
from tablefollow.sources.table import Table
from tablefollow.sync.control import ControlStore
from tablefollow.sync.syncer import Syncer
from tablefollow.workspace import get_job_folder

LOCAL_TABLES = ("booth_voter", "calendar_entries")

_REPORT_SCHEMA = """
    step_no int, table_name string, status string, consecutive_errors bigint, rows_synced bigint,
    total_rows_synced bigint, last_ts timestamp_ntz, last_id string"""


class Deployment:
    """A control store and a warehouse under ``folder``, with ``data_dir`` as the ``local`` source.

    All state is persisted, so reopening the same folder is equivalent to a restart.
    """

    def __init__(
        self,
        data_dir: str,
        folder: Folder,
        tables: Sequence[str] = LOCAL_TABLES,
        **control_tables: Folder,
    ):
        sources = {LOCAL_SOURCE: {"path": data_dir, "tables": tables}}
        self.data_dir = data_dir
        self.connections = Connections(folder.spark, {"sources": sources})
        self.control = ControlStore(folder / "control").create_tables(**control_tables)
        self.warehouse = Warehouse(folder / "warehouse")
        self.syncer = Syncer(self.connections.source, self.warehouse, self.control)

    def start_table_from(
        self, input_name: str, settings: TableSettings, *extra_columns: str
    ) -> Table:
        """Return the destination table, seeding it from an input plus extra columns if missing."""
        table = self.warehouse.table(settings.dest_table)
        get_or_create_input_copy(
            self.data_dir, input_name, table.folder, *extra_columns
        )
        return table

    def stored_settings(self, table_name: str) -> TableSettings:
        """Load a configured table's current settings from the control store."""
        return TableSettings.from_stored(self.control.settings(table_name))


def create_configured_deployment(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Deployment:
    """Create a deployment whose configuration is seeded from the ``local_config`` input."""
    config_folder = input_location(spark, data_dir, "local_config")
    return Deployment(
        data_dir, get_job_folder(spark, work_dir), sync_config=config_folder
    )


class ProgressReport:
    """Collects a snapshot of a table's persisted state after each step of a workflow."""

    def __init__(self):
        self._records: list[dict] = []
        self._destinations: list[DataFrame] = []

    def note(self, deployment: Deployment, settings: TableSettings) -> None:
        """Record the table's current state as a new step. Destination rows are counted lazily."""
        state = deployment.control.journal(settings.table_name).state()
        position = deployment.syncer.position(settings)
        step_no = len(self._records) + 1
        self._records.append(
            {
                **vars(state),
                "step_no": step_no,
                "rows_synced": state.run and state.run.rows_synced,
                "last_ts": position.ts,
                "last_id": position.id,
            }
        )
        dest_df = deployment.warehouse.table(settings.dest_table).read()
        self._destinations.append(dest_df.selectExpr("*", f"{step_no} AS step_no"))

    def rows(self) -> DataFrame:
        """Return one row per step, including the ``dest_row_count`` as of that step."""
        snapshots = reduce(
            DataFrame.union, (df.select("step_no") for df in self._destinations)
        )
        steps = records_to_df(snapshots.sparkSession, self._records, _REPORT_SCHEMA)
        return _with_count(steps, snapshots, "dest_row_count")

    def rows_against(self, source_df: DataFrame, settings: TableSettings) -> DataFrame:
        """Return :meth:`rows` plus ``rows_in_step``, the number of rows that match the source.

        All recorded steps must belong to the same table.
        """
        fingerprint = row_fingerprint(source_df.schema, settings.value_columns)
        compare_columns = [*quote_all(settings.key), fingerprint.alias("fingerprint")]
        dest_hashes = reduce(DataFrame.union, self._destinations).select(
            *compare_columns, "step_no"
        )
        source_hashes = source_df.select(compare_columns)
        matched_df = dest_hashes.join(source_hashes, source_hashes.columns, "left_semi")
        return _with_count(self.rows(), matched_df, "rows_in_step")


def _with_count(steps: DataFrame, df: DataFrame, count_column: str) -> DataFrame:
    counts = df.groupBy("step_no").agg(
        *to_aliased_columns(**{count_column: "count(1)"})
    )
    return steps.join(counts, "step_no", "left").fillna({count_column: 0})
