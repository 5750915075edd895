"""Validate and deduplicate the loader's change feed, and merge it into the location table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal
from placewright.schemas import KEY

CHANGE_FIELDS = (KEY, "location", "enrichment_enabled")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with a null key, address or enrichment flag, with the rejection `reason`."""
    return (
        changes.withColumn("reason", _missing_field_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the address and enrichment flag of the latest valid change for each key, as the struct `change`."""
    latest_change = F.expr(
        "max_by(struct(location, enrichment_enabled), struct(changed_at, change_id)) AS change"
    )
    return changes.dropna(subset=list(CHANGE_FIELDS)).groupBy(KEY).agg(latest_change)


def merge_changes(
    changes: DataFrame, locations: DataFrame, how: str, now: datetime
) -> DataFrame:
    """Upsert one `change` per key into the locations, and return the resulting rows with their `action`."""
    action_sql = """
        CASE WHEN in_table IS NULL THEN 'inserted'
             WHEN change IS NULL THEN 'unchanged'
             WHEN NOT (change.location <=> location) THEN 'readdressed'
             WHEN NOT (change.enrichment_enabled <=> enrichment_enabled) THEN 'toggled'
             ELSE 'unchanged' END"""
    joined = changes.join(locations.withColumn("in_table", F.lit(True)), KEY, how)
    return joined.withColumn("action", F.expr(action_sql)).withColumns(
        {
            "location": F.coalesce("change.location", "location"),
            "enrichment_enabled": F.coalesce(
                "change.enrichment_enabled", "enrichment_enabled"
            ),
            "enrichment_status": F.expr(
                "if(action = 'readdressed', NULL, enrichment_status)"
            ),
            "load_dttm": F.when(
                F.col("action") == "inserted", timestamp_literal(now)
            ).otherwise(F.col("load_dttm")),
        }
    )


def _missing_field_reason() -> Column:
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"null_{name}") for name in CHANGE_FIELDS]
    )
