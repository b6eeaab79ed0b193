"""Shared fixtures: one local Spark session, the test-data folder, DuckDB helpers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="calibra-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("calibra-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_root() + "/sf0.1"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root() + "/sf0.001"
