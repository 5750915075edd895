"""Spark session setup, recommended configuration and configurable size limits."""

import inspect
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Options required for correct results. Jobs set them even if the session was created elsewhere.
REQUIRED_CONFIG = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_CONFIG = REQUIRED_CONFIG | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Observed metrics arrive as listener events, which must not be dropped when task events fill the queue.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Thresholds at which operators switch strategy; they never affect results. Override with spark.placewright.NAME.
DEFAULT_LIMITS = {
    "smallBytes": 4
    << 20,  # Input up to this size is joined directly, without sampling or pre-filtering.
    "hotKeyRows": 20_000,  # A join key with up to this many rows is never salted.
    "pushdownKeys": 1_000,  # Up to this many keys are pushed down as a scan filter.
    "broadcastKeys": 1_000_000,  # Up to this many keys are broadcast.
    "rowsPerBucket": 5_000_000,  # A larger table is bucketed before the selector runs key lookups on it.
    "topRows": 10_000,  # Top-N results up to this size are merged in a single task.
    "edgesPerTask": 500_000,  # A graph is contracted until it has at most this many edges.
    "pointsPerCell": 32,  # Clustering skips neighbour enumeration in cells with more points than this.
    "sitesPerCell": 64,  # Nearest-site search subdivides cells with more sites than this.
    "textsPerBucket": 512,  # Text similarity search splits buckets with more texts than this.
}


def build_session(
    app_name: str, master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `config`.

    SQL options passed to spark-submit take precedence over the recommended ones.
    """
    sql_options = {
        key: value
        for key, value in RECOMMENDED_CONFIG.items()
        if key.startswith("spark.sql.")
    }
    startup_options = {
        key: value
        for key, value in RECOMMENDED_CONFIG.items()
        if key not in sql_options
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=startup_options | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in sql_options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return a size limit from the session configuration, falling back to `DEFAULT_LIMITS`."""
    return int(spark.conf.get(f"spark.placewright.{name}", str(DEFAULT_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def at_most_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Cap the number of shuffle partitions at `count` for queries started inside the block."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", min(original_partitions, count))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def pickle_modules_by_value(*members: Any) -> None:
    """Pickle the modules of these functions or classes by value, so they need not be installed on executors."""
    for member in members:
        cloudpickle.register_pickle_by_value(inspect.getmodule(member))
