"""Check that each built-in job with an equivalent SQL query returns exactly the same result.

Each job runs twice: with default settings on the sample tables, and on the edge-case tables with
range splitting and salting forced for every group.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablefollow import snapshots
from tablefollow.catalog import JOBS
from tablefollow.equivalent_sql import load_statements
from tablefollow.operators.ranges import UNSPLIT_ROWS_SETTING
from tests.comparing import assert_matches_sql, get_physical_plan

STATEMENTS = load_statements()


def check(spark, data_dir: str, name: str) -> None:
    result_df = getattr(snapshots, name, JOBS[name])(spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(result_df).split("\n\n")[0]
    )
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir):
    """Run the selected checks concurrently, since query planning dominates small jobs."""
    split_session = spark.newSession()
    split_session.conf.set(UNSPLIT_ROWS_SETTING, "0")
    inputs = {"sample": (spark, sample_dir), "awkward": (split_session, awkward_dir)}
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(check, *inputs[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_equivalent_sql(checks, name, tables):
    checks[tables, name].result()
