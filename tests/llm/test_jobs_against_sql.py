"""Tests that job outputs expressible in SQL match their reference queries on the sample tables."""

from zlib import crc32

import pandas as pd
import pytest

from tablefollow.equivalent_sql import load_statements
from tablefollow.llm import jobs
from tests.comparing import connect_duckdb


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.quality_verdicts, "base_quality_signals"),
        (jobs.source_mix, "mixing_targets"),
        (jobs.nearest_vectors, "nearest_vectors"),
        (jobs.language_model_scores, "single_token_scores"),
        (jobs.license_labels, "base_license_phrases"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    conn = connect_duckdb(sample_dir)
    conn.create_function(
        "crc32", lambda text: crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    expected = conn.sql(load_statements()[statement]).to_arrow_table().to_pandas()
    columns = list(expected.columns)
    actual = job(spark, sample_dir).select(columns).toArrow().to_pandas()
    sorted_dfs = [
        df.sort_values(columns[:2], ignore_index=True) for df in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*sorted_dfs, rtol=1e-10)
