"""Migration of the location table to a single key scheme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.status import is_claimed
from placewright.functions.text import address_key
from placewright.functions.times import latest_first_sort_key
from placewright.progress import log_progress
from placewright.schemas import KEY
from placewright.scratch import materialize
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace


def migrate_location_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Rekey every address to its canonical key, so that it joins to scraped records and is billed only once.

    Rows that share a new key are deduplicated, preferring a non-null address, then a non-null place, then the latest
    response. A newer response without a place ranks lower because it may come from a failed call. The surviving row
    is enabled if any duplicate was, and takes their earliest load time. Claims made under an old key are cleared
    because their responses would match no row. Returns each old key with its `new_hash` and a `survives` flag, for
    updating downstream references.
    """
    version = Workspace(spark, data_dir, settings).location_table.open()
    rekeyed = version.rows.withColumn(
        "new_hash", F.coalesce(address_key("location"), KEY)
    )
    dedup_order = F.struct(
        F.isnull("location"),
        F.isnull("place_id"),
        latest_first_sort_key(F.col("last_update_dttm")),
        KEY,
    )
    survivors = materialize(
        rekeyed.groupBy("new_hash").agg(
            F.min_by(KEY, dedup_order).alias(KEY),
            F.bool_or("enrichment_enabled").alias("enrichment_enabled"),
            F.min("load_dttm").alias("load_dttm"),
        )
    )
    is_orphaned_claim = is_claimed() & (F.col(KEY) != F.col("new_hash"))
    migrated = (
        version.rows.drop("enrichment_enabled", "load_dttm")
        .join(survivors, KEY)
        .withColumns(
            {
                KEY: F.col("new_hash"),
                "enrichment_status": F.when(
                    ~is_orphaned_claim, F.col("enrichment_status")
                ),
            }
        )
    )
    log_progress("migrate_location_keys", rows=version.replace(migrated))
    key_mapping = rekeyed.select(KEY, "new_hash").join(
        survivors.selectExpr(KEY, "true AS kept"), KEY, "left"
    )
    return key_mapping.selectExpr(KEY, "new_hash", "kept IS NOT NULL AS survives")
