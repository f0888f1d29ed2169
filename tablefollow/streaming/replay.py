"""Replay a stored table through a streaming job to backfill history or rebuild the job's state."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tablefollow.sources.files import Folder
from tablefollow.sources.inputs import input_location, read_input
from tablefollow.streaming.base import StreamJob

BATCH_BYTES = 1 << 30
MIN_BATCHES = 3


def replay(
    job: StreamJob, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> None:
    """Run the job over an input in batches of about ``batch_bytes``, resuming from its checkpoint.

    A folder's files are streamed in place, and later calls pick up new files. The file source cannot
    split a file across batches, so a single-file input is split into smaller files once.
    """
    spark = job.folder.spark
    location = input_location(spark, data_dir, name)
    input_df = read_input(spark, data_dir, name)
    total_bytes = location.size()
    num_batches = max(MIN_BATCHES, math.ceil(total_bytes / batch_bytes))
    if location.is_file():
        for stream_df in stage_batches(input_df, job.folder, num_batches):
            job.start(stream_df).awaitTermination()
    else:
        reader = spark.readStream.option(
            "maxBytesPerTrigger", 1 + total_bytes // num_batches
        )
        job.start(
            reader.schema(input_df.schema).parquet(location.path)
        ).awaitTermination()


def stage_batches(
    df: DataFrame, folder: Folder, num_batches: int = MIN_BATCHES
) -> Iterator[DataFrame]:
    """Stage ``df`` and move it into an inbox in batches, yielding the inbox stream after each one.

    If the inbox already exists, resume with the files that have not been moved yet.
    """
    staging_folder = folder / "waiting"
    inbox = folder / "inbox"
    if not staging_folder.exists():
        temp_folder = folder.new_folder("draft-")
        rows_per_batch = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_batch).parquet(temp_folder.path)
        temp_folder.move_to(staging_folder)
    inbox.create()
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(inbox.path)
    delivered_files = inbox.names("*.parquet")
    if delivered_files:
        yield stream_df
    files = sorted([*delivered_files, *staging_folder.names("*.parquet")])
    for i in range(num_batches):
        batch_files = files[
            i * len(files) // num_batches : (i + 1) * len(files) // num_batches
        ]
        if pending_files := sorted(set(batch_files) - set(delivered_files)):
            for file in pending_files:
                (staging_folder / file).move_to(inbox / file)
            yield stream_df
