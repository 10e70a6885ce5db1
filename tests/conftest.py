"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from citeweave.session import build_session
from tests.datasets import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m -XX:MetaspaceSize=300m",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data folders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Data directory with a few thousand papers, enough to evaluate estimates and models."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(samples, tmp_path_factory) -> str:
    """Data directory with the smallest sample tables plus handwritten edge-case rows."""
    return write_edge_case_tables(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config, restoring the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
