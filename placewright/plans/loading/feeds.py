"""Ingest new and updated addresses from the scraper and the loader's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.operators.changes import (
    CHANGE_FIELDS,
    latest_changes,
    merge_changes,
    rejected_changes,
)
from placewright.operators.skew import narrow_to
from placewright.operators.updates import distinct_addresses, new_locations
from placewright.progress import log_progress
from placewright.schemas import KEY
from placewright.scratch import materialize, materialize_with_count
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace


def register_scraped_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Insert and return the scraped addresses whose standard key is not in the table, with enrichment enabled."""
    workspace = Workspace(spark, data_dir, settings)
    snapshot = workspace.location_table.open()
    addresses = distinct_addresses(workspace.read("scraped_addresses"))
    inserted = materialize(new_locations(addresses, snapshot.rows, settings.now()))
    log_progress("register_scraped_addresses", inserted=snapshot.upsert(inserted))
    return inserted


def upsert_location_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Upsert the latest change per key, resetting the status of changed addresses so that they are geocoded again.

    Changes missing the key, address or enrichment flag are quarantined. Returns every row of the merged table
    with the `action` taken: inserted, readdressed, toggled or unchanged.
    """
    workspace = Workspace(spark, data_dir, settings)
    snapshot = workspace.location_table.open()
    now = settings.now()
    changes = workspace.read("location_changes")
    rejected_count = workspace.quarantine("location_changes").append_new(
        rejected_changes(changes), "change_id"
    )
    latest, change_count = materialize_with_count(latest_changes(changes))
    affected_rows = narrow_to(snapshot.rows, latest, KEY, change_count)
    changed_rows = merge_changes(latest, affected_rows, "left", now).filter(
        "action <> 'unchanged'"
    )
    log_progress(
        "upsert_location_changes",
        rejected=rejected_count,
        written=snapshot.upsert(changed_rows),
    )
    merged = merge_changes(latest, snapshot.rows, "full", now)
    return merged.select(
        *CHANGE_FIELDS,
        "enrichment_status",
        "load_dttm",
        "last_update_dttm",
        "place_id",
        "action",
    )


def key_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Report change feed keys that would violate the primary key on insert: null, duplicated or already stored."""
    workspace = Workspace(spark, data_dir, settings)
    key_stats = (
        workspace.read("location_changes")
        .groupBy(KEY, "location", "change_id")
        .agg(F.count("*").alias("copies"))
        .groupBy(KEY, "location")
        .agg(F.sum("copies").alias("feed_rows"), F.count("*").alias("changes"))
        .groupBy(KEY)
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("changes").alias("changes"),
            F.count("location").alias("addresses"),
            F.min("location").alias("address"),
        )
    )
    return (
        key_stats.join(
            workspace.locations().selectExpr(KEY, "location", "true AS stored"),
            KEY,
            "left",
        )
        .filter(f"{KEY} IS NULL OR feed_rows > 1 OR stored")
        .selectExpr(
            KEY,
            "feed_rows",
            "changes",
            "addresses",
            "stored IS NOT NULL AS in_table",
            "stored IS NOT NULL AND (addresses > 1 OR addresses = 1 AND NOT (address <=> location)) AS other_address",
        )
    )
