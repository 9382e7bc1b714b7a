"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sessionflow.sources.storage import Folder
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST transition within the recorded data.

    Results must not depend on the session time zone.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset directories: recorded data at three scales, synthetic edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return an empty temporary folder."""
    return Folder(spark, str(tmp_path))
