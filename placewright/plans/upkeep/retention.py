"""Jobs that write a new full snapshot of the location table, superseding its earlier versions."""

from pyspark.sql import DataFrame, SparkSession

from placewright.functions.status import null_to_false, is_stale
from placewright.progress import log_progress
from placewright.schemas import KEY, LOCATION_COLUMNS
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.catalog import register_snapshot
from placewright.sources.workspace import Workspace

_COLUMNS_KEPT_ON_EXPIRY = (
    KEY,
    "location",
    "enrichment_enabled",
    "enrichment_status",
    "load_dttm",
    "last_update_dttm",
    "place_id",
)


def expire_cached_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Null out the geocoder content of stale rows, as a provider's terms may require. They remain due for refresh.

    `place_id` is retained. Earlier table versions still contain the content until the table's owner deletes them.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.location_table
    is_expired = null_to_false(is_stale(settings.stale_before()))
    version = table.open()
    columns_to_purge = set(LOCATION_COLUMNS).difference(_COLUMNS_KEPT_ON_EXPIRY)
    purge_exprs = [
        f"if(expired, NULL, {name}) AS {name}" if name in columns_to_purge else name
        for name in table.schema.names
    ]
    flagged = workspace.spread(version.rows, "ref_location").withColumn(
        "expired", is_expired
    )
    log_progress(
        "expire_cached_answers", rows=version.replace(flagged.selectExpr(*purge_exprs))
    )
    if settings.catalog_table:
        register_snapshot(table, settings.catalog_table)
    return table.read().selectExpr(*LOCATION_COLUMNS).withColumn("expired", is_expired)


def compact_location_table(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Compact the table's change sets into a single snapshot clustered by key, and return it.

    This avoids merge-on-read, and a small batch of claims or responses touches few files. Once the table has
    `buckets`, merges and later compactions no longer shuffle it. The service can keep running during compaction.
    """
    table = Workspace(spark, data_dir, settings).location_table
    log_progress("compact_location_table", rows=table.open().compact())
    if settings.catalog_table:
        register_snapshot(table, settings.catalog_table)
    return table.read().selectExpr(*LOCATION_COLUMNS)
