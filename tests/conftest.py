"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from shelflake.operators.skew import HOT_KEY_ROWS_CONF
from shelflake.session import build_session, temporary_settings
from tests.odd_rows import make_edge_case_tables
from tests.rows import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Checksum files would double the number of small files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with build_session("shelflake-tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def mixed_tables(small_dir) -> dict[str, list[dict]]:
    """Return the small tables with edge-case rows appended."""
    return {
        name: read_rows(small_dir, name) + rows
        for name, rows in make_edge_case_tables().items()
    }


@pytest.fixture(scope="session")
def mixed_dir(mixed_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("mixed"), **mixed_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database() -> str:
    return f"test_{uuid4().hex}"


@pytest.fixture
def few_rows_are_heavy(spark):
    """Lower the hot-key threshold to 12 rows to exercise the skewed and regular ordering paths."""
    with temporary_settings(spark, {HOT_KEY_ROWS_CONF: "12"}):
        yield
