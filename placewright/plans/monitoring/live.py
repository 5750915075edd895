"""Streaming monitors that consume the topics and persist their results to tables across restarts."""

from pyspark.sql import DataFrame, SparkSession

from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace
from placewright.streaming.monitors import (
    maintain_hourly_counters,
    maintain_location_state,
    maintain_outage_windows,
)
from placewright.streaming.timeouts import run_timeout_monitor


def hourly_counters_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Maintain hourly counts of queued requests, returned results, rejected messages and the backlog."""
    return maintain_hourly_counters(Workspace(spark, data_dir, settings))


def outage_alerts_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Detect geocoder outages over sliding windows. An outage is only visible as a spike in empty responses."""
    return maintain_outage_windows(Workspace(spark, data_dir, settings))


def request_timeouts_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Emit an alert for each request with no result within ten minutes, to detect lost messages and stuck claims."""
    return run_timeout_monitor(Workspace(spark, data_dir, settings))


def lifecycle_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Derive each location's status from the request stream, the result stream and operator resets.

    The location_state table is updated from all three sources in each micro-batch and can be queried at any time.
    """
    return maintain_location_state(Workspace(spark, data_dir, settings))
