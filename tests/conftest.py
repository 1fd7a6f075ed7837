"""Shared fixtures: a local Spark session and the sample census datasets."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tallyfold.session import build_session
from tests import support

# The tests run thousands of tiny jobs, for which the optimising JIT costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    " -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def census() -> str:
    """Path to a sample census with several batches and every kind of data quality issue."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_census() -> str:
    """Path to a sample census with enough municipalities to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a DataFrame from a schema and rows."""
    return partial(support.frame, spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.getAll.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable auto-broadcast and partition coalescing so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
