"""Tables of geocoded locations, places and records, each fully overwritten on publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.answers import parse_location_type, parse_result_types
from placewright.functions.times import latest_first_sort_key
from placewright.operators.scraped import join_records_to_locations
from placewright.schemas import KEY
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

_GEOCODE_COLUMNS = [
    "place_id",
    "formatted_address",
    "latitude",
    "longitude",
    "short_country",
    "short_admin_area_level_1",
]


def publish_location_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Publish the geocoded locations with their JSON columns parsed, partitioned by country.

    Partition paths cannot distinguish null from '', so the partition column is `country`, a copy of
    `short_country`. The rebalance hint splits large countries across multiple tasks and files.
    """
    workspace = Workspace(spark, data_dir, settings)
    geocoded = workspace.read_spread("ref_location").filter("place_id IS NOT NULL")
    dimension = geocoded.select(
        KEY,
        "location",
        *_GEOCODE_COLUMNS,
        "long_locality",
        "long_postal_code",
        parse_location_type("location_type").alias("location_precision"),
        F.array_join(parse_result_types("result_type"), ",").alias("result_types"),
        "last_update_dttm",
        F.col("short_country").alias("country"),
    )
    return workspace.publish(
        "location_dimension",
        dimension.hint("rebalance", "country"),
        partition_by="country",
    )


def place_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Publish one master record per place, taken from its most recently geocoded address variant."""
    workspace = Workspace(spark, data_dir, settings)
    candidate = F.struct(
        latest_first_sort_key(F.col("last_update_dttm")).alias("recency"),
        F.col(KEY).alias("master_hash"),
        "formatted_address",
        "latitude",
        "longitude",
        "short_country",
    )
    places = (
        workspace.locations()
        .filter("place_id IS NOT NULL")
        .groupBy("place_id", "location")
        .agg(
            F.min(candidate).alias("master"),
            F.count("*").alias("rows"),
            F.min("load_dttm").alias("loaded"),
        )
        .groupBy("place_id")
        .agg(
            F.min("master").alias("master"),
            F.sum("rows").alias("locations"),
            F.count("location").alias("spellings"),
            F.min("loaded").alias("first_loaded"),
        )
        .select("place_id", "master.*", "locations", "spellings", "first_loaded")
        .drop("recency")
    )
    return workspace.publish("place_dimension", places)


def enrich_scraped_records(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Publish the deduplicated scraped records with each address's cached geocode and match state."""
    workspace = Workspace(spark, data_dir, settings)
    state_sql = "CASE WHEN place_id IS NOT NULL THEN 'resolved' WHEN result_count = 0 THEN 'no_result' ELSE 'waiting' END"
    cached_geocodes = workspace.locations().selectExpr(
        KEY, f"{state_sql} AS cached_state", *_GEOCODE_COLUMNS
    )
    record_columns = ["record_id", "entity_id", "address"]
    records = join_records_to_locations(
        workspace.read("scraped_addresses"), record_columns, cached_geocodes, "left"
    ).selectExpr(
        *record_columns,
        "if(address IS NULL, 'no_address', coalesce(cached_state, 'unknown')) AS match_state",
        *_GEOCODE_COLUMNS,
    )
    return workspace.publish("enriched_records", records)
