from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickmill.functions.times import SECOND
from clickmill.session import build_session, settings
from clickmill.streaming.run import Run, Until
from clickmill.workspace import Workspace
from tests.support import awkward
from tests.support.settings import LARGE_TABLE_SETTINGS, NON_UTC_SETTINGS
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        "spark.driver.memory": "8g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    }
    # Allow one retry per task so that tests can inject task failures.
    session = build_session("tests", "local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Tables:
    """One week of sample data for the shop's tables."""
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root: Path) -> Tables:
    """A sample large enough to evaluate approximate aggregates and models."""
    return Tables(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """A small sample extended with schema-valid edge-case rows."""
    return awkward.build(
        Tables(data_root / "sf0.001"), Tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture
def tables(tmp_path: Path) -> Tables:
    """Empty tables for a test to populate."""
    return Tables(tmp_path / "input")


@pytest.fixture
def work(spark: SparkSession) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def run(work: Workspace) -> Run:
    """A run that stops after processing all available data and resumes from its checkpoint on restart."""
    return Run.once(work, Until.CAUGHT_UP)


@pytest.fixture
def live_run(spark: SparkSession, run: Run) -> Iterator[Run]:
    """A run that stays active until test teardown."""
    yield replace(run, until=Until.STOPPED, interval=SECOND / 10)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def foreign_time_zone(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NON_UTC_SETTINGS):
        yield
