"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rillworks.operators.lookup import BROADCAST_BYTES_SETTING
from rillworks.operators.ordered import SLICE_ROWS_SETTING
from rillworks.settings import FolderSettings, Settings, TopicSettings
from tests.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that forces large-table code paths (slicing and salting) on small tables."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "7")
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def recorded_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def settings(tmp_path):
    """Return settings pointing to empty folders under ``tmp_path`` for the test to populate."""
    names = ("output", "checkpoints", "drop", "tables")
    (tmp_path / "drop").mkdir()
    return Settings(
        FolderSettings(*(str(tmp_path / name) for name in names)),
        TopicSettings(start="earliest"),
    )
