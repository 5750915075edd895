"""Reports on pending locations, their priority and their release schedule."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.status import (
    is_enabled_and_unclaimed,
    null_to_false,
    is_never_enriched,
    is_pending,
    is_stale,
)
from placewright.functions.text import address_key
from placewright.functions.times import timestamp_literal
from placewright.operators.ordered import with_running_values, with_rank
from placewright.operators.updates import queue_order
from placewright.schemas import KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace


def pending_locations(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """List the addresses that need geocoding and why, flagging those that also qualify in strict mode."""
    return _read_backlog(Workspace(spark, data_dir, settings)).select(
        KEY,
        "location",
        null_to_false(is_never_enriched()).alias("never_enriched"),
        null_to_false(is_stale(settings.stale_before())).alias("stale"),
        null_to_false(is_enabled_and_unclaimed()).alias("strict_mode"),
    )


def release_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compute the queue position, selector cycle and expected release time of each pending address."""
    backlog = _read_backlog(Workspace(spark, data_dir, settings)).select(
        KEY, "load_dttm"
    )
    batch_size = settings.fetch_size
    first_batch_size = settings.fetch_size * settings.first_cycle_factor
    cycle = F.expr(
        f"greatest(0, (queue_position - {first_batch_size} + {batch_size} - 1) div {batch_size})"
        if batch_size
        else "0L"
    )
    release_at = (
        timestamp_literal(settings.now())
        + F.lit(timedelta(seconds=settings.sleep_interval)) * cycle
    )
    return with_rank(backlog, queue_order(), "queue_position").select(
        KEY, "queue_position", cycle.alias("cycle"), release_at.alias("release_at")
    )


def prioritize_by_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Rank the backlog by the number of scraped records per address, to make the best use of a limited API quota.

    `covered_records` is the cumulative number of records covered by geocoding all addresses up to that rank.
    """
    workspace = Workspace(spark, data_dir, settings)
    record_counts = (
        workspace.read("scraped_addresses")
        .groupBy("address")
        .agg(F.count_distinct("record_id").alias("records"))
        .select(address_key("address").alias(KEY), "records")
    )
    backlog = (
        _read_backlog(workspace)
        .join(record_counts, KEY, "left")
        .selectExpr(KEY, "coalesce(records, 0) AS demand")
    )
    running_totals = {"priority": F.lit(1), "covered_records": F.col("demand")}
    return with_running_values(
        backlog, [], [F.desc("demand"), KEY], totals=running_totals
    )


def _read_backlog(workspace: Workspace) -> DataFrame:
    return workspace.locations().filter(
        is_pending(workspace.settings.stale_before(), workspace.settings.strict)
    )
