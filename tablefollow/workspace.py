"""Folders for outputs and intermediate tables, on storage shared by all executors."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablefollow.sources.files import Folder, OwnFolder

_intermediates: ContextVar[list[OwnFolder]] = ContextVar("intermediates")


def has_shared_folder(spark: SparkSession) -> bool:
    """Return whether the session has shared storage for intermediate data."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return bool(path) or sc.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not has_shared_folder(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tablefollow-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "tablefollow"


def get_job_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder for a job's tables: ``path`` if given, or a new one in shared storage."""
    return Folder(spark, path) if path else get_shared_folder(spark).new_folder("job-")


def create_intermediate_folder(spark: SparkSession) -> OwnFolder:
    """Create a folder in shared storage for the current job's intermediate data."""
    folder = get_shared_folder(spark).new_folder("intermediate-")
    _intermediates.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and read it back to avoid recomputation.

    Unlike cached blocks, the files survive executor loss.
    """
    folder = create_intermediate_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate folders that this thread created inside the block.

    DataFrames built in the block must also be consumed in it.
    """
    created_folders: list[OwnFolder] = []
    token = _intermediates.set(created_folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in created_folders:
            folder.remove()
