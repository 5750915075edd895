"""Load the location table from CSV files, export it, and reconcile it against an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.operators.skew import broadcast_if_small, salted_join
from placewright.progress import log_progress
from placewright.schemas import KEY, LOCATION_COLUMNS
from placewright.scratch import materialize_with_count, write_scratch_table
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.catalog import register_snapshot
from placewright.sources.csv_files import (
    field_sql,
    parse_records,
    read_records,
    to_csv_record,
    with_fields,
    write_records,
)
from placewright.sources.workspace import Workspace

_REJECT_COLUMNS = ["file_name", "line_id", "reason", "csv_record"]


def load_location_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Create or replace the location table from CSV records and return it.

    Records that violate the column types or the primary key are quarantined with their file, line and reason.
    Valid records are deduplicated by key, keeping the first.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.location_table
    accepted, rejected = split_records(_read_csv_records(workspace))
    quarantined_count = workspace.quarantine("location_csv").append(rejected)
    log_progress(
        "load_location_csv",
        loaded=table.open().replace(accepted),
        rejected=quarantined_count,
    )
    if settings.catalog_table:
        register_snapshot(table, settings.catalog_table)
    return table.read().selectExpr(*LOCATION_COLUMNS)


def rejected_csv_records(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Dry-run a CSV load: list the records it would reject and why, without modifying the table."""
    _, rejected = split_records(_read_csv_records(Workspace(spark, data_dir, settings)))
    return rejected.select("line_id", "file_name", "reason")


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed rows to load and rejected records with their `reason`.

    Duplicates are detected using only keys and line IDs, so the wide rows are shuffled only if there are too
    many duplicates to broadcast.
    """
    parsed, _ = write_scratch_table(parse_records(records))
    valid = parsed.filter("reason IS NULL")
    keys = valid.select(KEY, "line_id")
    key_stats = keys.groupBy(KEY).agg(
        F.min("line_id").alias("first_line"), F.count("*").alias("records")
    )
    duplicate_keys = salted_join(
        keys, key_stats.filter("records > 1"), [KEY], spread_by=["line_id"]
    )
    duplicate_line_ids = broadcast_if_small(
        *materialize_with_count(
            duplicate_keys.filter("line_id > first_line").select("line_id")
        )
    )
    duplicates = valid.join(duplicate_line_ids, "line_id", "left_semi").withColumn(
        "reason", F.lit("repeated_key")
    )
    rejected = (
        parsed.filter("reason IS NOT NULL")
        .select(*_REJECT_COLUMNS)
        .union(duplicates.select(*_REJECT_COLUMNS))
    )
    return valid.join(duplicate_line_ids, "line_id", "left_anti"), rejected


def export_location_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Export the full table as CSV files that can seed another database. Returns each row's CSV record."""
    workspace = Workspace(spark, data_dir, settings)
    records = workspace.read_spread("ref_location").select(
        KEY, to_csv_record().alias("csv_record")
    )
    write_records(records, workspace.work / "exports" / "location_csv")
    return records


def reconcile_csv_export(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """List the keys that were added or removed, or whose address or status changed, since a CSV export."""
    workspace = Workspace(spark, data_dir, settings)
    values_sql = f"struct({field_sql('location')} AS location, {field_sql('enrichment_status')} AS enrichment_status)"
    exported = (
        with_fields(_read_csv_records(workspace))
        .filter("well_formed")
        .selectExpr(f"{field_sql(KEY)} AS {KEY}", f"{values_sql} AS old", "line_id")
        .filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(F.min_by("old", "line_id").alias("old"))
    )
    current = workspace.locations().selectExpr(
        KEY, "struct(location, enrichment_status) AS new"
    )
    return (
        exported.join(current, KEY, "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            KEY,
            "CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added' ELSE 'changed' END AS difference",
            "old.location AS old_location",
            "new.location AS new_location",
            "old.enrichment_status AS old_status",
            "new.enrichment_status AS new_status",
        )
    )


def _read_csv_records(workspace: Workspace) -> DataFrame:
    files = workspace.settings.csv_files
    return (
        read_records(workspace.spark, files)
        if files
        else workspace.read_spread("location_csv")
    )
