from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forgesight.sources import Scratch, TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def large_inputs(spark, monkeypatch):
    """Force the large-input code paths: no broadcast joins and no repartitioning of scans."""
    monkeypatch.setattr("forgesight.session.MIN_BYTES_PER_CORE", 0)
    for key, value in LARGE_INPUT_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_INPUT_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def many_buckets(monkeypatch):
    """Partition even the smallest table into 16 buckets."""
    monkeypatch.setattr("forgesight.sources.partitions.BUCKET_BYTES", 1)
    monkeypatch.setattr("forgesight.sources.partitions.MAX_BUCKETS", 16)
