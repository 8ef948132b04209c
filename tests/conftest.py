"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="featurepulse-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("featurepulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        # A zone other than UTC shows that day boundaries do not follow it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)
