"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tablefollow.operators.ranges import UNSPLIT_ROWS_SETTING
from tablefollow.session import build_session
from tablefollow.sources.files import Folder
from tests.awkward_tables import write_edge_case_tables
from tests.service import Service


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests are too short to benefit from the JVM's optimizing JIT compiler.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ["JAVA_TOOL_OPTIONS"] = f"{jit_options} -Dderby.system.home={temp_dir}"
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[4]", **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, which are large enough to span several pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    """Write tables with the sample schemas and many ties, nulls, duplicates and malformed strings."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path):
    """Return a Folder backed by an empty temporary directory."""
    return Folder(spark, str(tmp_path))


@pytest.fixture
def service(folder):
    """Return a new service with an empty source."""
    return Service(folder)


@pytest.fixture
def as_if_large(spark):
    """Force range splitting and salting on small tables to exercise the large-table code path."""
    spark.conf.set(UNSPLIT_ROWS_SETTING, "0")
    yield
    spark.conf.unset(UNSPLIT_ROWS_SETTING)
