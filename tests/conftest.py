"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import made_up
from topicloom.session import build_session
from topicloom.sources.store import Store
from topicloom.sources.tables import ParquetSource


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="test the queries on these tables: 'made_up', a folder in TEST_DATA_DIR or a path",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables") or ["made_up", "sf0.01"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "topicloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving and a half-hour offset exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("made_up"), made_up.odd_tables()
    )


@pytest.fixture(scope="session")
def data_dir(request, made_up_dir):
    if request.param == "made_up":
        return made_up_dir
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def store(spark, made_up_dir, tmp_path):
    """Return an empty output store with the synthetic tables as its source."""
    return Store(ParquetSource(spark, made_up_dir), tmp_path / "store")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def start_losing(spark, monkeypatch):
    """Once called, simulate executor loss: drop cached and shuffle data before each action."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return action(*args, **kwargs)

        return wrapper

    def patch_actions() -> None:
        df_class = type(spark.range(0))
        for name in ("checkpoint", "collect", "count", "toArrow"):
            monkeypatch.setattr(
                df_class, name, with_executor_loss(getattr(df_class, name))
            )
        monkeypatch.setattr(
            DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
        )

    return patch_actions
