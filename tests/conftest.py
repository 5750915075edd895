"""Fixtures shared by all tests. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import logging
import os
from dataclasses import replace
from pathlib import Path

import pytest

from placewright.session import build_session
from placewright.settings import DETERMINISTIC_SETTINGS

pytest.register_assert_rewrite("tests.support")

# Thresholds low enough that a few dozen rows exercise the large-table code paths.
TINY_LIMITS = {
    "smallBytes": 0,
    "hotKeyRows": 5,
    "pushdownKeys": 2,
    "broadcastKeys": 10,
    "rowsPerBucket": 30,
    "topRows": 5,
    "edgesPerTask": 4,
    "pointsPerCell": 4,
    "sitesPerCell": 6,
    "textsPerBucket": 2,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks once, to mimic a cluster."""
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("placewright tests", "local[4,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the sample dataset with 1,600 locations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths: trigger salting, and disable automatic broadcasts and partition coalescing."""
    configure(
        {f"spark.placewright.{name}": value for name, value in TINY_LIMITS.items()}
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def settings(tmp_path):
    """Return default settings with a work directory, so that state persists between jobs in a test."""
    return replace(
        DETERMINISTIC_SETTINGS, work_dir=str(tmp_path / "work"), sleep_interval=0
    )


@pytest.fixture
def reports(caplog):
    """Return a function that lists the counters logged so far for a given stage name."""
    caplog.set_level(logging.INFO, "placewright")
    return lambda stage: [
        record.counters
        for record in caplog.records
        if getattr(record, "stage", None) == stage
    ]
