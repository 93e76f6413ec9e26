from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from listinglens.session import build_session
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("listinglens tests", local_cores=8)
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the session time zone, so use one that is far from the
    # service's and observes daylight saving.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a month of generated traffic, with shops, codes and tickets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data(tmp_path: Path) -> DataFolder:
    """Create input tables that are empty except for a few rows in the code table."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
