"""Shared Spark session for the tests.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
Outputs and checkpoints go to a fresh scratch folder per test session.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_dir: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orchard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(scratch_dir: str) -> str:
    return tempfile.mkdtemp(prefix="out-", dir=scratch_dir)
