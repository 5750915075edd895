"""End-to-end warehouse load in a single job."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.status import null_to_false, is_pending
from placewright.operators.changes import (
    CHANGE_FIELDS,
    latest_changes,
    merge_changes,
    rejected_changes,
)
from placewright.operators.lookup import Geocoder
from placewright.operators.scraped import (
    join_records_to_locations,
    count_rows_per_address,
)
from placewright.operators.skew import broadcast_if_small, narrow_to
from placewright.operators.updates import distinct_addresses, enrich, new_locations
from placewright.progress import log_progress
from placewright.schemas import RESPONSE_COLUMNS, KEY
from placewright.scratch import write_scratch_table
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.locations import compact_if_needed
from placewright.sources.workspace import Workspace

_PUBLISHED_COLUMNS = (
    "location",
    "formatted_address",
    "place_id",
    "latitude",
    "longitude",
)


def load_enrich_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Merge the loader's changes, register scraped addresses, geocode pending rows and publish the records.

    The first three steps are committed to the location table atomically, so readers never see a partial load. The
    deduplicated scraped records are then written to warehouse_records with their location's address, place and
    coordinates. Incomplete changes are quarantined. Reruns are idempotent, even after an interruption, and do not
    repeat provider calls whose responses were stored. Returns every location with the number of `records` using it.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.location_table
    is_due = is_pending(settings.stale_before(), settings.strict)
    now = settings.now()
    changes = workspace.read("location_changes")
    scraped = workspace.read("scraped_addresses")
    rejected_count = workspace.quarantine("location_changes").append_new(
        rejected_changes(changes), "change_id"
    )
    # A single scan of the records finds both the addresses to register and the hot keys that would skew the join below.
    address_counts, _ = write_scratch_table(count_rows_per_address(scraped))
    with workspace.resumable("load_enrich_publish", workspace.geocoder()) as geocoder:
        written_count = table.update(
            lambda rows: _build_upsert_rows(
                rows, changes, address_counts, geocoder, is_due, now
            )
        )
    log_progress("load_enrich_publish", rejected=rejected_count, written=written_count)
    compact_if_needed(table)

    locations = table.read()
    records = join_records_to_locations(
        scraped,
        scraped.columns,
        locations.select(KEY, *_PUBLISHED_COLUMNS),
        "left",
        counts=address_counts,
    )
    record_counts = (
        workspace.publish("warehouse_records", records)
        .groupBy(KEY)
        .agg(F.count("*").alias("records"))
    )
    location_summary = locations.select(
        *CHANGE_FIELDS,
        "enrichment_status",
        "last_update_dttm",
        "result_count",
        "place_id"
    )
    return location_summary.join(record_counts, KEY, "left").fillna({"records": 0})


def _build_upsert_rows(
    locations: DataFrame,
    changes: DataFrame,
    address_counts: DataFrame,
    geocoder: Geocoder,
    is_due: Column,
    now: datetime,
) -> DataFrame:
    """Return the rows to insert or update, with their final values. For unchanged rows, only the keys are shuffled."""
    latest, change_count = write_scratch_table(latest_changes(changes))
    merged = merge_changes(
        latest, narrow_to(locations, latest, KEY, change_count), "left", now
    )
    modified, modified_count = write_scratch_table(
        merged.filter("action <> 'unchanged'").select(*locations.columns)
    )
    existing_keys = locations.select(KEY).union(modified.select(KEY))
    new_rows = new_locations(
        distinct_addresses(address_counts, grouped=True), existing_keys, now
    )
    unmodified = locations.join(
        broadcast_if_small(modified.select(KEY), modified_count), KEY, "left_anti"
    )
    all_locations = unmodified.unionByName(modified).unionByName(
        new_rows, allowMissingColumns=True
    )
    backlog, backlog_count = write_scratch_table(
        all_locations.filter(is_due).drop(*RESPONSE_COLUMNS)
    )
    enriched = enrich(backlog, geocoder, now, backlog_count).select(*locations.columns)
    return enriched.unionByName(modified.filter(~null_to_false(is_due)))
