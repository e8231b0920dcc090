"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from marquee.operators.requests import get_valid_requests
from marquee.plans.training import train_model
from marquee.recommenders.model import Model, ModelStore
from marquee.recommenders.router import recommend
from marquee.runtime import STATE_STORE_SETTING, build_session, checkpoint
from marquee.sources.inputs import read_input, read_inputs
from marquee.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.rows import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "4g",
        # JIT compilation and memory zeroing dominate runtime on tiny tables, so reduce both.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset and DST expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables(), ())
    )


@pytest.fixture(scope="session")
def model_dir(
    spark: SparkSession, awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory with one model trained on the edge-case tables. Tests must not write to it."""
    store_dir = str(tmp_path_factory.mktemp("model"))
    train_model(
        *read_inputs(spark, awkward_dir, "movies", "ratings"),
        ModelStore(spark, store_dir),
    )
    return store_dir


@pytest.fixture(scope="session")
def model(spark: SparkSession, model_dir: str) -> Model:
    return ModelStore(spark, model_dir).load()


@pytest.fixture(scope="session")
def answers(spark: SparkSession, model: Model, awkward_dir: str) -> DataFrame:
    """Return the shared model's recommendations for the valid edge-case requests."""
    return checkpoint(
        recommend(
            get_valid_requests(read_input(spark, awkward_dir, "rec_requests")), model
        )
    )


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables as large: more partitions, no auto-broadcast, low skew thresholds."""
    session = spark.newSession()
    options = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    for name, value in options.items():
        session.conf.set(name, value)
    return session
