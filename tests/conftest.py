"""Shared fixtures: a small local Spark session and the tables under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from scorebook.session import build_session
from scorebook.sources.warehouse import create_warehouse
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny stages, which need a large JVM code cache rather than large memory pages.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_tables(data_dir, tmp_path_factory):
    """Write a copy of the sf0.01 tables with nulls, duplicates and edge-case rows added."""
    return write_dirty_copy(data_dir / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, folder):
    """Create an empty warehouse in ``folder``."""
    return create_warehouse(spark, folder)
