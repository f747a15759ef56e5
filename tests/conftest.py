"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("page_views", "click_lines", "user_actions", "behavior_rules", "word_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="clickflow-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture
def many_buckets(spark):
    """Force arrival buckets of a few rows, so every scan crosses many buckets."""
    spark.conf.set("clickflow.scan.rowsPerBucket", "37")
    spark.conf.set("clickflow.scan.minBuckets", "3")
    yield
    spark.conf.unset("clickflow.scan.rowsPerBucket")
    spark.conf.unset("clickflow.scan.minBuckets")
