"""Archival of unused locations, which removes them from the location table and from the paid refresh."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.status import is_claimed, null_to_false
from placewright.functions.text import address_key
from placewright.functions.times import timestamp_literal
from placewright.operators.skew import broadcast_if_small, salted_join
from placewright.progress import log_progress
from placewright.schemas import KEY, LOCATION_SCHEMA
from placewright.scratch import write_scratch_table
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.catalog import register_snapshot
from placewright.sources.stored_table import StoredTable
from placewright.sources.workspace import Workspace


def archive_unused_locations(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Move unclaimed rows that were neither loaded nor scraped within `idle_days` to the location_archive table.

    The archive is written first, so an interruption between the two writes loses no data, and the next run leaves
    each row in exactly one table. Returns the key of every original row, with `last_used_at` and `archived`.
    """
    workspace = Workspace(spark, data_dir, settings)
    version = workspace.location_table.open()
    archive = workspace.table("location_archive", LOCATION_SCHEMA, KEY)
    is_recent = F.greatest("last_used_at", "load_dttm") >= timestamp_literal(
        settings.now() - timedelta(days=settings.idle_days)
    )
    usage = _with_last_use(version.rows, workspace.read("scraped_addresses"))
    decisions, _ = write_scratch_table(
        usage.select(
            KEY,
            "last_used_at",
            (~null_to_false(is_recent) & ~is_claimed()).alias("archived"),
        )
    )

    idle = decisions.filter("archived").select(KEY)
    idle_count = idle.count()
    idle_keys = broadcast_if_small(idle, idle_count)
    active_rows = version.rows.join(idle_keys, KEY, "left_anti")
    _unarchive_active_rows(archive, active_rows)
    if idle_count:
        archive.open().upsert(version.rows.join(idle_keys, KEY, "left_semi"))
        version.replace(active_rows)
        if settings.catalog_table:
            register_snapshot(workspace.location_table, settings.catalog_table)
    log_progress("archive_unused_locations", archived=idle_count)
    return decisions


def _with_last_use(locations: DataFrame, scraped: DataFrame) -> DataFrame:
    """Add `last_used_at`, the latest scrape time of any record that matches by address text or canonical key."""
    last_seen = (
        scraped.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.max("scraped_at").alias("seen_at"))
    )
    staged_last_seen, _ = write_scratch_table(last_seen)
    by_text = staged_last_seen.selectExpr("address AS location", "seen_at AS by_text")
    by_key = staged_last_seen.groupBy(address_key("address").alias(KEY)).agg(
        F.max("seen_at").alias("by_key")
    )
    matched = salted_join(
        locations, by_text, ["location"], "left", spread_by=[KEY]
    ).join(by_key, KEY, "left")
    return matched.withColumn("last_used_at", F.greatest("by_text", "by_key"))


def _unarchive_active_rows(archive: StoredTable, active_rows: DataFrame) -> None:
    """Delete archive copies left by an interrupted run for rows that have since become active again.

    A key that was archived and later reloaded has a different load time, so its earlier row stays archived.
    """
    version = archive.open()
    active_keys = active_rows.selectExpr(
        f"{KEY} AS staying_key", "load_dttm AS staying_since"
    )
    join_condition = F.expr(f"{KEY} = staying_key AND load_dttm <=> staying_since")
    if (
        version.number
        and not version.rows.join(active_keys, join_condition, "left_semi").isEmpty()
    ):
        version.replace(version.rows.join(active_keys, join_condition, "left_anti"))
