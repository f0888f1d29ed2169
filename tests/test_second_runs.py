"""Check that jobs that persist tables to a ``work_dir`` can be rerun in the same directory."""

import inspect

import pytest

from tablefollow.catalog import JOBS
from tablefollow.loads.jobs import upsert_listed_columns
from tablefollow.sources.inputs import read_input

WRITING_JOBS = [
    name for name in JOBS if "work_dir" in inspect.signature(JOBS[name]).parameters
]


def test_rerun_with_smaller_feed_does_not_delete_rows(spark, sample_dir, folder):
    work_dir = (folder / "work").path
    feed_df = read_input(spark, sample_dir, "booth_voter_feed")
    feed_df.limit(5).write.parquet((folder / "booth_voter_feed.parquet").path)
    first_run_df = upsert_listed_columns(spark, sample_dir, work_dir)
    assert (
        upsert_listed_columns(spark, folder.path, work_dir).count()
        == first_run_df.count()
    )
